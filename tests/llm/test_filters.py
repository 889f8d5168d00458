"""Tests for quality filtering, benchmark decontamination and URL filtering."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import to_pandas, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    URLS,
    replace_words,
    documents,
    make_unique_words,
    random_text,
)
from vaxtally.llm import decontamination, quality, urls
from vaxtally.llm.corpus import read, read_trusted_ids


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr("vaxtally.llm.corpus.BROADCAST_BYTES", 0)


def benchmark(spark, *texts):
    return documents(spark, list(texts)).withColumnRenamed("doc_id", "item_id")


def pages(spark, page_urls):
    return documents(spark, page_urls).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def test_log_ratio_matches_multinomial_reference(spark, either_join):
    texts = ["a b a b c", "a b", "x y x y", "a x", "c"]
    features = [
        [*words, *brute_force.runs(words, 2)] for words in map(str.split, texts)
    ]
    target_counts = Counter(sum(features[:2], []))
    raw_counts = Counter(sum(features, []))
    target_share = target_counts.total() / raw_counts.total()
    log_ratios = {
        feature: np.log(
            (target_counts[feature] + 2) / (raw_counts[feature] * target_share + 2)
        )
        for feature in raw_counts
    }

    docs = documents(spark, texts)
    scored_df = quality.judge(docs, quality.fit(docs, docs.where("doc_id < 2")))

    actual = [row.log_ratio for row in scored_df.orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        [np.mean([log_ratios[f] for f in doc_features]) for doc_features in features],
        abs=1e-3,
    )
    assert not re.search("Python|Arrow", get_physical_plan(scored_df))


def test_quality_filter_generalizes_to_held_out_documents(spark, sample_dir):
    docs = read(spark, sample_dir, "documents")
    labels_df = read(spark, sample_dir, "labels")
    log_ratios = quality.fit(
        docs, read_trusted_ids(spark, sample_dir).where("doc_id % 2 = 0")
    )
    held_out_df = labels_df.where("doc_id % 2 = 1 AND toxic = 0")
    scored_pdf = to_pandas(
        quality.judge(docs, log_ratios)
        .join(held_out_df, "doc_id")
        .where("NOT base_failed")
    )
    assert scored_pdf.kept[scored_pdf.quality == 1].mean() >= 0.98
    assert scored_pdf.kept[scored_pdf.quality == 0].mean() <= 0.1


def test_quality_threshold_is_inclusive(spark):
    docs = documents(spark, [random_text(1, 50)])
    for score_thousandths, expected_kept in [(-500, True), (-501, False)]:
        assert (
            quality.judge(docs, [score_thousandths] * quality.NUM_BUCKETS, -0.5)
            .first()
            .kept
            == expected_kept
        )


def test_flags_overlap_with_two_substitutions_but_not_three(spark, either_join):
    benchmark_text = make_unique_words("w", 13)
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = documents(
        spark, [replace_words(benchmark_text, *positions) for positions in edits]
    )

    flagged_df = decontamination.flag_contaminated(
        docs, benchmark(spark, benchmark_text)
    )

    actual = [row.contaminated for row in flagged_df.orderBy("doc_id").collect()]
    assert actual == [len(positions) == 2 for positions in edits]


def test_overlaps_ignore_case_and_punctuation_and_require_full_match_for_short_items(
    spark,
):
    long_item = make_unique_words("é", 20)
    short_item = make_unique_words("s", 8)
    texts = [
        f"one two {long_item.upper().replace(' ', ', ')} three",
        f"one {short_item}!",
        replace_words(short_item, 7),
        short_item[:-3],
        long_item[: long_item.index(" é12")],
        "too few words here",
    ]
    benchmark_df = benchmark(spark, long_item, short_item, texts[5])
    overlaps_df = decontamination.find_overlaps(documents(spark, texts), benchmark_df)
    assert sorted(overlaps_df.drop("text_key").collect()) == [
        (0, 2, 22, 8),
        (1, 1, 9, 1),
    ]
    assert not re.search("Python|Arrow", get_physical_plan(overlaps_df))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_SIEVE_WORDS", 512)
    seeds_df = spark.range(50_000).selectExpr("id", "xxhash64(id) AS seed")
    passed_ids = {
        row.id
        for row in decontamination._apply_bloom_filter(
            seeds_df, seeds_df.where("id < 1000")
        ).collect()
    }
    assert passed_ids >= set(range(1000)) and len(passed_ids) < 1300


def test_rejects_masks_that_could_miss_an_overlap(spark):
    with pytest.raises(ValueError, match="would miss"):
        decontamination.flag_contaminated(
            documents(spark, []), benchmark(spark), decontamination.OverlapConfig(13, 3)
        )


def test_pattern_rules_apply_when_no_site_rule_matches(spark):
    rows = urls.judge(pages(spark, URLS[-4:])).orderBy("page_id").collect()
    assert [(row.rule, row.pattern, row.verdict) for row in rows] == [
        (None, "^bets^", "block"),
        (None, None, "allow"),
        ("com/", "^casino^", "allow"),
        (None, "^adult-education^", "allow"),
    ]


def test_rules_are_indexed_by_rarest_whole_token(spark):
    rules = [
        urls.site_rule("block", "shop.example.com"),
        urls.pattern_rule("block", "/example/ban*ner.com^"),
        urls.pattern_rule("block", "track"),
    ]
    pages_df = pages(
        spark, ["http://shop.example.com/", "http://example.com/", "http://other.com/"]
    )
    assert urls.index_by_rarest_token(pages_df, rules) == {
        "shop": [0],
        "example": [1],
        "": [2],
    }


def test_block_takes_precedence_when_site_rules_tie(spark):
    rules = [urls.site_rule(verdict, "a.org") for verdict in ("allow", "block")]
    assert urls.judge(pages(spark, ["http://a.org/"]), rules).first().verdict == "block"


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    page_urls = ["".join(rng.choice(list("abAB/.-"), 12)) for _ in range(400)]
    patterns = ["".join(rng.choice(list("aabbB/.-*^"), 7)) for _ in range(150)]
    rules = [urls.pattern_rule("block", pattern) for pattern in patterns]

    rows = urls.judge(pages(spark, page_urls), rules).collect()

    for row in rows:
        matching_rules = (
            rule.name for rule in rules if re.search(rule.expression, row.url.lower())
        )
        assert row.pattern == next(matching_rules, None)
    assert {row.verdict for row in rows} == {"allow", "block"}
