"""Python reference implementations of the exact operators, written for clarity rather than performance."""

import re
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest

WHITESPACE = " \t\n\x0b\x0c\r"


def lowercase_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def extract_alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def sliding_windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def rank(doc_id):
    return doc_id is None, doc_id or 0


def positions_to_spans(positions):
    starts = sorted(position for position in positions if position - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )


def simhash(text, shingle_words=3):
    words = split_words(lowercase_ascii(text))
    shingles = sliding_windows(words, shingle_words) or ([words] if words else [])
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, has_edge):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for node in component_by_node:
        for other in component_by_node:
            if component_by_node[node] is not component_by_node[other] and has_edge(
                node, other
            ):
                merged = component_by_node[node] | component_by_node[other]
                component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def compute_quality_metrics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for the text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    window_counts = Counter(sliding_windows(words, 8))
    repeated_positions = {
        start + offset
        for start, window in enumerate(sliding_windows(words, 8))
        if window_counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_repeated_lines(rows, min_documents=10, min_chars=1):
    """Remove lines repeated across documents, yielding (doc_id, text, n_lines, n_dropped) rows."""

    def normalize_line(line):
        return lowercase_ascii(line.strip(WHITESPACE))

    doc_frequencies = Counter(
        key
        for _, text in rows
        for key in set(map(normalize_line, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize_line(line)) < min_chars
            or doc_frequencies[normalize_line(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def compute_contamination(rows, benchmark_items, window_words=10):
    """Find n-gram overlap with the benchmark, yielding (doc_id, n_words, n_hit, hit_spans, item_ids) rows."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in benchmark_items:
        words = extract_alphanumeric_words(text)
        for window in filter(
            None, sliding_windows(words, window_words) or [tuple(words)]
        ):
            item_ids_by_window[window].add(item_id)
    for doc_id, text in rows:
        words = extract_alphanumeric_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_window)):
            for start, window in enumerate(sliding_windows(words, size)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_window[window]
        yield doc_id, len(words), len(hit_positions), positions_to_spans(
            hit_positions
        ), sorted(matched_item_ids - {None})


def without_repeated_bytes(rows, min_length=50):
    """Remove byte sequences seen in earlier documents, yielding (doc_id, removed_spans, kept_bytes) rows."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, content in sorted(encoded_rows, key=lambda row: rank(row[0])):
        for start in range(len(content) - min_length + 1):
            first_doc_by_window.setdefault(content[start : start + min_length], doc_id)
    for doc_id, content in encoded_rows:
        first_doc_ids = (
            first_doc_by_window[content[start : start + min_length]]
            for start in range(len(content) - min_length + 1)
        )
        duplicate_starts = [
            start
            for start, first_doc_id in enumerate(first_doc_ids)
            if first_doc_id != doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(min_length)
        }
        yield doc_id, positions_to_spans(removed_positions), bytes(
            value
            for position, value in enumerate(content)
            if position not in removed_positions
        )


def certain_personal_data(text):
    """Return (kind, start, end) for each PII span detected by regexes and checksums alone."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value):
        weighted = (
            digit * (1 + index % 2)
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
