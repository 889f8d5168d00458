"""Brute-force reference implementations of the corpus operators in plain Python."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import numpy as np

from vaxtally.llm.vocabulary import Vocabulary


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def is_held_out(doc_id: int | None, n_folds: int) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % n_folds == 2


def runs(items: list, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def compute_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(runs(tokens, 3))
    repeat_starts = [
        pos
        for pos, trigram in enumerate(runs(tokens, 3))
        if trigram_counts[trigram] > 1
    ]
    n_repeated = len({pos + offset for pos in repeat_starts for offset in range(3)})
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def find_rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    assignments = re.finditer(
        rf"""({keywords})["']? *[:=] *["']?([a-z0-9+/_.=-]+)""", ascii_lower(text)
    )
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 6]
    for kind, pattern, min_length in [
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ]:
        spans += [
            (kind, *m.span())
            for m in re.finditer(pattern, text or "")
            if len(m[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def find_removed_positions(texts: list[str], window_size: int) -> list[set[int]]:
    seen, removed = set(), []
    for text in texts:
        removed.append(set())
        for pos, ngram in enumerate(runs(words(text), window_size)):
            if ngram in seen:
                removed[-1].update(range(pos, pos + window_size))
            seen.add(ngram)
    return removed


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words(ascii_lower(text))
    return set(runs(tokens, min(width, len(tokens)))) if tokens else set()


def components(n_nodes: int, edges) -> list[int]:
    """Label each node 0, 1, ... with the smallest node id in its connected component."""
    labels = np.arange(n_nodes)
    for src, dst in edges:
        low, high = sorted(labels[[src, dst]])
        labels[labels == high] = low
    return labels.tolist()


def find_near_duplicate_groups(
    texts: list[str | None], width: int = 5, threshold_pct: int = 75
) -> list[int]:
    shingle_sets = [set(map(hash, shingles(text, width))) for text in texts]

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        passes_size_filter = (
            a and b and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        )
        return passes_size_filter and (100 + threshold_pct) * len(
            a & b
        ) >= threshold_pct * (len(a) + len(b))

    pairs = combinations(range(len(shingle_sets)), 2)
    return components(
        len(shingle_sets),
        [
            (i, j)
            for i, j in pairs
            if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j])
        ],
    )


def benchmark_windows(
    texts: list[str | None], items: dict[int, str]
) -> list[set[tuple]]:
    """For each text, return the (item id, position) pairs where at least 11 of 13 tokens match.

    A window with two substitutions still has an intact trigram, so shared trigrams give all
    candidate alignments.
    """

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    tokens_by_item = {item_id: tokenize(text) for item_id, text in items.items()}
    trigram_index = defaultdict(list)
    for item_id, item_tokens in tokens_by_item.items():
        for pos, trigram in enumerate(runs(item_tokens, 3)):
            trigram_index[trigram].append((item_id, pos))

    def find_matching_windows(doc_tokens: list[str]) -> set[tuple]:
        alignments = {
            (i, pos - item_pos)
            for pos, trigram in enumerate(runs(doc_tokens, 3))
            for i, item_pos in trigram_index[trigram]
        }
        return {
            (item_id, pos + offset)
            for item_id, offset in alignments
            for pos, window in enumerate(runs(tokens_by_item[item_id], 13))
            if 0 <= pos + offset <= len(doc_tokens) - 13
            and sum(
                a == b
                for a, b in zip(window, doc_tokens[pos + offset : pos + offset + 13])
            )
            >= 11
        }

    return [find_matching_windows(tokenize(text)) for text in texts]


def site_verdict(url: str | None) -> tuple:
    rules = {
        ("com", "/"): "allow",
        ("example.com", "/en/"): "block",
        ("www.example.com", "/en/"): "allow",
        ("net", "/es/"): "block",
        ("net", "/fr/"): "block",
    }
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (domain + path_prefix, verdict)
        for (domain, path_prefix), verdict in rules.items()
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def compute_piece_weights(vocab: Vocabulary, weights: np.ndarray) -> dict[bytes, float]:
    piece_weights = defaultdict(lambda: -np.inf)
    for piece, weight in zip(vocab.spellings, weights):
        piece_weights[piece] = np.logaddexp(piece_weights[piece], weight)
    return dict(piece_weights)


def log_marginal(text: str, weights: dict[bytes, float]) -> float:
    data = f" {text}".encode() if text else b""
    forward = [0.0]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - 64, 0), end)
            if data[start:end] in weights
        ]
        forward.append(
            np.logaddexp.reduce([forward[s] + weights[data[s:end]] for s in starts])
        )
    return forward[-1]
