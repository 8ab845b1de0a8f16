"""Brute-force reference implementations of the exact operators, used as test oracles."""

import re
from collections import Counter, defaultdict

import xxhash


def normalize_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def find_contamination(docs, items, window=10):
    """Yield each document's id, word count, contaminated word count and matching benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := normalize_words(text):
            for start in range(max(len(words) - window + 1, 1)):
                ngram_index[words[start : start + window]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text, *_ in docs:
        words = normalize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids - {None})


def find_fuzzy_matches(words, window, shingle_size, min_matches, max_shift):
    """Yield spans of ``words`` with at least ``min_matches`` shingles of ``window``, each offset by at most ``max_shift``."""

    def make_shingles(tokens):
        return [
            tokens[n : n + shingle_size] for n in range(len(tokens) - shingle_size + 1)
        ]

    for start in range(max(len(words) - len(window), 0) + 1):
        span_shingles = make_shingles(words[start : start + len(window)])
        num_matches = sum(
            shingle in span_shingles[max(n - max_shift, 0) : n + max_shift + 1]
            for n, shingle in enumerate(make_shingles(window))
        )
        if min(num_matches, len(span_shingles)) >= min_matches:
            yield start, min(start + len(window), len(words))


def find_secret_spans(text, rules):
    matches = [
        (match.start(rule.group), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group if rule.length_group is None else rule.length_group])
        >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def remove_duplicate_spans(docs, window):
    """Yield each document's id, byte length, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text, *_ in docs]
    counts = Counter(
        text[n : n + window] for text in texts for n in range(len(text) - window + 1)
    )
    for (doc_id, *_), text in zip(docs, texts):
        duplicate_mask = bytearray(len(text))
        for n in range(len(text) - window + 1):
            if counts[text[n : n + window]] > 1:
                duplicate_mask[n : n + window] = b"x" * window
        remaining = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining


def simhash(text):
    """Return the unsigned 64-bit SimHash fingerprint of the text."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_connected_components(fingerprints, max_distance=3):
    """Return the connected components of distinct unsigned fingerprints, linked by Hamming distance."""
    components = []
    for fingerprint in set(fingerprints):
        adjacent = [
            component
            for component in components
            if any(
                (fingerprint ^ member).bit_count() <= max_distance
                for member in component
            )
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset([fingerprint]).union(*adjacent)]
    return set(components)


def simhash_components(docs):
    """Yield each document's id, its fingerprint and the minimum id in its component."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in docs]
    for component in find_connected_components(value for _, value in fingerprints):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, min_id) for member in members)
