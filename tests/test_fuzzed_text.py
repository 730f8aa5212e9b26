"""Fuzz the strict JSON and CSV parsers against pure-Python reference implementations."""

import json
import math
import random
import re

from rankcast.domain import FEATURES
from rankcast.functions.csv_text import split_fields
from rankcast.serving.requests import decode_requests
from rankcast.sources.tables import create_small_dataframe

JSON_FRAGMENTS = [
    *"{}[]\",:.-+eE0159 \t\n\\/'é\x00\x0c",
    "null",
    "true",
    "NaN",
    '"grid":2,',
    "\\u0031",
    "e400",
    "{}",
]
CSV_FRAGMENTS = [*"\",a1 \\\r'é", '""', '","']


def fuzz_texts(texts, fragments, count=6000):
    rng = random.Random(0)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 3)):
            offset = rng.choice(
                [0, len(text), *(rng.randint(0, len(text)) for _ in range(8))]
            )
            text = (
                text[:offset]
                + rng.choice(["", *fragments])
                + text[offset + rng.randint(0, 1) :]
            )
        yield text


def decode(payload):
    """Return a request's errors and seven features. Numbers are read as strings, so quoted ones are handled the same."""

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_feature(name):
        text = fields.get(name)
        if not isinstance(text, str) or not re.fullmatch(
            r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", text
        ):
            return None
        value = float(text)
        return (
            value
            if math.isfinite(value) and (name != "grid" or value in range(1, 25))
            else None
        )

    try:
        fields = json.loads(
            payload, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        fields = None
    errors = (
        ",".join(name for name in FEATURES if parse_feature(name) is None)
        if isinstance(fields, dict)
        else "payload"
    )
    return errors, *(None if errors else parse_feature(name) for name in FEATURES)


def split(line):
    """Return a CSV line's fields, or None if malformed. A comma is a delimiter only after an even number of quotes."""
    fields = [""]
    for character in line:
        if character == "," and fields[-1].count('"') % 2 == 0:
            fields.append("")
        else:
            fields[-1] += character
    values = [
        field[1:-1].replace('""', '"') if '"' in field else field for field in fields
    ]
    quoted_values = ['"' + value.replace('"', '""') + '"' for value in values]
    return (
        values
        if all(
            '"' not in field or field == quoted
            for field, quoted in zip(fields, quoted_values)
        )
        else None
    )


def test_request_decoding_matches_reference_parser(spark):
    values = dict(zip(FEATURES, [12, 5.5, "5.0", -100, 3e-7, "150", 2]))
    seed_payloads = [
        json.dumps(values),
        json.dumps(values | {"note": [{"a": "}\n"}, 1]}, separators=",:"),
    ]
    payloads = list(fuzz_texts(seed_payloads, JSON_FRAGMENTS))
    decoded_df = decode_requests(
        create_small_dataframe(spark, enumerate(payloads), "id int, payload string")
    )
    results = {
        payloads[row.id]: row[1:]
        for row in decoded_df.select("id", "errors", *FEATURES).collect()
    }
    assert {
        payload: actual
        for payload, actual in results.items()
        if actual != decode(payload)
    } == {}
    assert {"", "payload", *FEATURES} <= {errors for errors, *_ in results.values()}


def test_csv_splitting_matches_reference_parser(spark):
    lines = fuzz_texts(['1,"a, ""b""",,""', "1,2,3", ""], CSV_FRAGMENTS)
    df = create_small_dataframe(spark, zip(lines), "line string")
    results = dict(df.select("line", split_fields(df.line)).collect())
    assert {
        line: actual for line, actual in results.items() if actual != split(line)
    } == {}
    assert 0.2 < list(results.values()).count(None) / len(results) < 0.8
