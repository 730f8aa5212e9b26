"""Small synthetic input tables that are far dirtier and more skewed than real data.

Driver 1, constructor 1 and race 1 are hot keys. Dates are duplicated, missing or inconsistent
with the season, some ids lie at the limits of the 64-bit range, and every table has duplicates,
superseded rows, nulls and unmatched join keys.
"""

import json
import random
from datetime import date, datetime, timedelta

from rankcast.domain import FEATURES
from rankcast.sources import schemas
from tests.support import INFINITY, NAN, write_table

TEAM_IDS = [1, 2, 3, 2**63 - 1, 2**63 - 2, -(2**63)]


class MessyDataGenerator(random.Random):
    def spoil(self, value, *bad_values, chance=0.08):
        return self.choice([None, *bad_values]) if self.random() < chance else value

    def numbered(self, rows):
        """Assign ids in random order, then add duplicates, including many of a single row."""
        rows = [
            (row_id, *row) for row_id, row in enumerate(self.sample(rows, len(rows)))
        ]
        rows += self.choices(rows, k=len(rows) // 10) + rows[:1] * 100
        return self.sample(rows, len(rows))

    def versions(self, keys):
        return [key for key in keys for _ in range(self.choice([1, 1, 1, 2, 3]))]

    def most_of(self, keys):
        return [key for key in keys if self.random() < 0.9]

    def team(self):
        return self.choice([1, 1, *TEAM_IDS, self.randint(7, 30)])

    def finish(self):
        grid = self.randint(0, 9)
        return (
            self.team(),
            self.spoil(grid, 25),
            self.spoil(max(1, grid + self.randint(-3, 3)), 0, -1),
            self.spoil(1),
        )

    def standing(self):
        return self.spoil(self.randint(0, 60) / 2, NAN, INFINITY), self.spoil(
            self.randint(1, 9), chance=0.04
        )

    def standings(self, keys):
        return self.numbered(
            [(*key, *self.standing()) for key in self.versions(self.most_of(keys))]
        )

    def moment(self, day, delay_days):
        hours = self.choice([0, 0, 15, 23])
        return datetime(day.year, day.month, day.day) + timedelta(
            self.choice([0, 0, 0, -9, 7, delay_days]), hours=hours
        )

    def payload(self):
        values = {
            name: self.randint(1, 24) for name in self.sample(FEATURES, len(FEATURES))
        }
        values = {
            name: self.spoil(value, "7", "x", 0, 3.5, True, [1], chance=0.05)
            for name, value in values.items()
        }
        text = json.dumps(values)
        return self.spoil(
            text, "", text[:-5], f"[{text}]", f"{text}{text}", text.upper(), chance=0.15
        )

    def csv_file(self, table, rows):
        fields = self.sample(
            table.needed_fields, len(table.needed_fields) - (self.random() < 0.1)
        )
        indices = [table.fields.index(field) for field in fields]
        lines = [[field.header for field in fields] + ["note"]]
        for row in rows:
            cells = [
                self.choice(["", r"\N"]) if row[index] is None else str(row[index])
                for index in indices
            ]
            cells = [
                self.spoil(cell, f'"{cell}"', f" {cell}", "x", '"', "1,2", chance=0.03)
                or ""
                for cell in cells
            ]
            lines.append(
                [*cells, self.choice(["", '"a, ""b"""'])]
                if self.random() < 0.97
                else []
            )
        text = self.choice(["", "\N{BYTE ORDER MARK}"]) + self.choice(
            ["\n", "\r\n"]
        ).join(map(",".join, lines))
        return self.spoil(
            table.file_kind, "laps", chance=0.04
        ) or "Results", self.spoil(text, "", chance=0.04)


def write_messy_tables(folder, seed):
    gen = MessyDataGenerator(seed)
    race_dates = {
        race: date(gen.randint(2016, 2024), 3, 1) + timedelta(7 * gen.randint(0, 5))
        for race in range(1, 161)
    }
    races = [
        (
            race,
            day.year + (gen.random() < 0.05),
            race % 9,
            gen.spoil(day),
            gen.spoil(race % 5),
            race % 3,
        )
        for race, day in gen.most_of(race_dates.items())
    ]
    car_keys = [
        (race, driver)
        for race in range(2, 151)
        for driver in {1, *gen.sample(range(2, 16), gen.randint(0, 7))}
    ]
    car_keys += [(1, driver) for driver in range(1, 200)]
    extra_keys = [(gen.randint(1, 165), gen.randint(1, 20)) for _ in range(150)]
    team_keys = [(race, team) for race in race_dates for team in [*TEAM_IDS, 7]]

    def generate_probability(forecaster):
        probability = (
            gen.random()
            if forecaster == "a"
            else gen.randint(0, 100) / 100 if forecaster == "b" else 0.5
        )
        return gen.spoil(probability, NAN, -0.1, 55.0, 0.0, 1.0)

    forecasts = [
        (*key, name)
        for name in ("a", "b")
        for key in gen.most_of(car_keys + extra_keys)
    ]
    forecasts += [
        (*key, name)
        for name, count in [("A", 60), ("a ", 1)]
        for key in gen.sample(car_keys, count)
    ]
    tables = {
        "races": races,
        "race_results": gen.numbered(
            [
                (*key, *gen.finish(), gen.spoil(gen.moment(race_dates[key[0]], 400)))
                for key in gen.versions(car_keys)
            ]
        ),
        "driver_standings": gen.standings(car_keys + extra_keys),
        "constructor_standings": gen.standings(team_keys),
    }
    files = [
        gen.csv_file(table, tables[table.name][start : start + 30])
        for table in schemas.RACE_TABLES
        for start in range(0, len(tables[table.name]), 20)
    ]
    corrected_keys = gen.versions(gen.sample(car_keys, 25) + extra_keys[:8])
    corrections = [
        (*key, *gen.finish(), gen.random() < 0.3, gen.moment(date(2025, 1, 1), 1))
        for key in corrected_keys
    ]
    grids = [
        (*key, gen.team(), gen.spoil(gen.randint(0, 25)))
        for key in gen.versions(extra_keys + car_keys[::7])
    ]
    requests = [
        (gen.moment(date(2024, gen.randint(3, 6), 1), 20), gen.payload())
        for _ in range(300)
    ]
    form_entries = [
        (
            entry_id,
            gen.spoil(gen.randint(0, 25)),
            *(gen.spoil(gen.uniform(-1, 20), NAN, INFINITY) for _ in range(6)),
        )
        for entry_id in range(100)
    ]

    for table in schemas.RACE_TABLES:
        write_table(folder, table, tables[table.name])
    write_table(
        folder,
        schemas.UPLOADS,
        [(upload_id, *file) for upload_id, file in enumerate(files)],
    )
    write_table(folder, schemas.CORRECTIONS, gen.numbered(corrections))
    write_table(folder, schemas.STARTING_GRIDS, gen.numbered(grids))
    write_table(
        folder,
        schemas.FORECASTS,
        gen.numbered(
            [(*f, generate_probability(f[2])) for f in gen.versions(forecasts)]
        ),
    )
    write_table(folder, schemas.REQUESTS, gen.numbered(requests))
    write_table(folder, schemas.FORM_ENTRIES, form_entries)
    return str(folder)
