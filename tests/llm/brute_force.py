"""Brute-force reference implementations of the text operators in plain Python."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

from tests.llm.corpus import words


def shingles(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    tokens = words((text or "").encode().lower().decode())
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def find_similar_pairs(
    sets: Iterable[tuple[int, frozenset]], threshold_pct: int
) -> list[tuple[int, int, float]]:
    return [
        (
            min(left_id, right_id),
            max(left_id, right_id),
            len(left & right) / len(left | right),
        )
        for (left_id, left), (right_id, right) in combinations(sets, 2)
        if left
        and 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right))
        if 100 * len(left & right) >= threshold_pct * len(left | right)
    ]


def components(edges: Iterable[tuple]) -> dict[int, int]:
    """Map each node to the smallest id in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for src, dst, *_ in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def compute_quality_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag base rule failures."""
    all_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(all_words[i : i + 5]) for i in range(len(all_words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(all_words) < 10 or 100 * n_repeated > 20 * len(all_words)
    return (
        len(all_words),
        sum(map(len, all_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def compute_mix_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int = 3
) -> dict:
    targets = {source: 0.0 for source in sizes if not weights[source]}
    while unallocated := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = [
            source
            for source in unallocated
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        for source in capped or unallocated:
            targets[source] = min(
                scale * weights[source], float(max_epochs * sizes[source])
            )
    return targets


def base_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value: str) -> bool:
        return (
            sum(digits(value)[::-2])
            + sum(2 * d - 9 * (d > 4) for d in digits(value)[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, m, is_valid)
        for kind, (regex, is_valid) in rules.items()
        for m in re.finditer(regex, text or "")
    )
    return [(kind, *m.span()) for kind, m, is_valid in matches if is_valid(m[0])]


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (regex, group, min_length) in rules.items()
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
