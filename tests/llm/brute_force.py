"""Brute-force reference implementations of the reports. Each takes ``documents`` rows and yields the expected rows."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from fractions import Fraction

import xxhash

from tests.brute_force import components


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))


def _digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (
        digit * 2 if i % 2 else digit for i, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


PERSONAL_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(_digits(match)) <= 19 and _passes_luhn(_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def find_rule_spans(docs: list[dict], rules: dict, by_start: bool) -> Iterator[tuple]:
    for doc in docs:
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in rules.items()
            for match in re.finditer(pattern, doc["text"] or "")
            if is_valid(match)
        ]
        spans.sort(key=lambda span: span[1] * by_start)
        counts = (sum(span[0] == kind for span in spans) for kind in rules)
        yield doc["doc_id"], *counts, sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        )


def fingerprint(text: str | None) -> int:
    words = split_on_whitespace(_lower(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicates(docs: list[dict]) -> Iterator[tuple]:
    simhashes = {doc["doc_id"]: fingerprint(doc["text"]) for doc in docs}
    for group in components(
        (a, b)
        for a in simhashes
        for b in simhashes
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 2
    ):
        yield from (
            (doc_id, f"{simhashes[doc_id]:016x}", min(group)) for doc_id in group
        )


def remove_repeated_spans(
    docs: list[dict], length: int = 200
) -> Iterator[tuple[int, int, list[tuple], bytes]]:
    """Yield each document's ID, size in bytes, removed spans and remaining bytes."""
    texts = [(doc["text"] or "").encode() for doc in docs]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for doc, text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        remaining_bytes = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        yield doc["doc_id"], len(text), [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], remaining_bytes


def contamination(
    docs: list[dict], items: list[dict], window: int = 13
) -> Iterator[tuple[int, int, set, list]]:
    """Yield each document's ID, word count, matched word positions and matched benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item in items:
        words = plain_words(item["text"])
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(
                str(item["item_id"])
            )
    for doc in docs:
        words = plain_words(doc["text"])
        hit_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc["doc_id"], len(words), hit_positions, sorted(matched_item_ids)


def find_license_phrases(docs: list[dict]) -> Iterator[tuple]:
    labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    for doc in docs:
        words = plain_words(doc["text"])
        ngrams = (
            (start, " ".join(words[start : start + length]))
            for start in range(len(words))
            for length in (2, 3)
        )
        matches = {start: labels[ngram] for start, ngram in ngrams if ngram in labels}
        position_bounds = min(matches, default=None), max(matches, default=None)
        yield doc["doc_id"], len(words), len(matches), *position_bounds, ",".join(
            sorted(set(matches.values()))
        )


def compute_mix_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: Fraction(remaining_budget * weight, sum(weights.values()))
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def sainte_lague(votes: dict[str, int], seats: int) -> list[str]:
    """Return the winner of each seat in allocation order. Ties go to the name that sorts first."""
    seat_counts, winners = Counter(), []
    for _ in range(seats):
        winners.append(
            max(
                sorted(votes),
                key=lambda name: Fraction(votes[name], 2 * seat_counts[name] + 1),
            )
        )
        seat_counts[winners[-1]] += 1
    return winners
