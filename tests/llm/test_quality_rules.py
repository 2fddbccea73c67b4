import random
import re
from collections import Counter
from dataclasses import replace

from sunwake.llm.quality_rules import (
    RULE_BITS,
    MINIMAL_POLICY,
    STANDARD_POLICY,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    compare_policies,
)
from sunwake.llm.queries import rule_ablations, rule_verdicts
from tests.llm.corpora import (
    frame,
    generate_text,
    read_pairs,
    split_on_whitespace,
    windows,
)
from tests.support import assert_same_rows, get_executed_plan

# Each text is constructed to fail exactly one rule.
FAILING_TEXTS = {
    "too_short": generate_text(1, 9),
    "repeated_phrases": f"{generate_text(1, 39)} {generate_text(2, 5)} {generate_text(2, 5)}",
    "symbol_heavy": generate_text(1, 40).replace(" ", "$$ "),
    "repeated_lines": "".join(f"{generate_text(seed, 9)}\nmenu\n" for seed in range(9)),
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(
        generate_text(seed, 9).replace(" ", "") for seed in range(12)
    ),
    "exclamations": generate_text(1, 40).replace(" ", "! "),
    "bullet_lines": "".join(f"- {generate_text(seed, 9)}\n" for seed in range(9)),
    "trailing_ellipses": "".join(f"{generate_text(seed, 9)}...\n" for seed in range(9)),
    "broken_encoding": generate_text(1, 40).replace("é", "\N{REPLACEMENT CHARACTER}"),
    "few_distinct_words": " ".join(
        f"word{word_id}" for word_id in random.Random(0).choices(range(12), k=150)
    ),
    "menu_separators": " | ".join(
        f"{generate_text(seed, 1)}-section {generate_text(-seed, 1)}-page"
        for seed in range(1, 12)
    ),
}


def brute_force(doc_id, text) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(windows(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(windows(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def keeps(failures: int) -> bool:
    failed_rules = {name for name, bit in RULE_BITS.items() if failures & bit}
    return (
        failed_rules.isdisjoint(STANDARD_POLICY.required)
        and len(failed_rules & {*STANDARD_POLICY.advisory}) <= 1
    )


def test_metrics_match_brute_force(spark, corpus):
    rows = rule_verdicts(spark, corpus).collect()
    assert_same_rows(
        [row[:7] for row in rows], [brute_force(*doc) for doc in read_pairs(corpus)]
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_additional_rules_agree_with_labels(spark, corpora):
    labels = dict(read_pairs(corpora["sample"], "labels"))
    rows = rule_verdicts(spark, corpora["sample"]).where("NOT base_failed").collect()
    confusion_matrix = Counter((labels.get(row.doc_id), row.kept) for row in rows)
    assert (
        confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )


def test_verdicts_and_ablations_are_derived_from_materialized_metrics(spark, corpus):
    verdicts = rule_verdicts(spark, corpus)
    assert "regexp_extract_all" not in get_executed_plan(verdicts)
    rows = verdicts.collect()
    decisive_rules = [
        [
            name
            for name, bit in RULE_BITS.items()
            if keeps(row.failures & ~bit) and not row.kept
        ]
        for row in rows
    ]
    regained_counts = Counter(name for names in decisive_rules for name in names)
    assert [row.kept for row in rows] == [keeps(row.failures) for row in rows]
    assert [row[-2:] for row in rows] == [
        (names[0], regained_counts[names[0]]) if names else (None, None)
        for names in decisive_rules
    ]
    expected = [
        (name, sum(bool(row.failures & bit) for row in rows), regained_counts[name])
        for name, bit in RULE_BITS.items()
    ]
    assert_same_rows(
        rule_ablations(spark, corpus).select("rule", "failed", "regained"),
        expected if rows else [],
    )


def test_always_with_reports_co_occurring_rule_failures(spark):
    metrics_df = spark.createDataFrame(
        zip([0, 0b0011, 0b0111, 0b0110, 0b1000]), ["failures"]
    )
    actual = {
        row.rule: row.always_with
        for row in compute_rule_ablations(metrics_df).collect()
    }
    assert [actual[name] for name in RULE_BITS] == [0b0010, 0, 0b0010, 0, *[None] * 8]


def test_each_rule_sets_its_own_bit(spark):
    assert FAILING_TEXTS.keys() == RULE_BITS.keys()
    docs = [
        (0, generate_text(1, 40)),
        (RULE_BITS["too_short"], None),
        *((RULE_BITS[name], text) for name, text in FAILING_TEXTS.items()),
    ]
    assert_same_rows(
        compute_quality_metrics(frame(spark, docs)).select("doc_id", "failures"),
        [(bit, bit) for bit, _ in docs],
    )


def test_ablations_match_applying_policy_without_the_rule(spark):
    metrics_df = spark.range(3_000).selectExpr(
        "xxhash64(id) & xxhash64(id, 1) & xxhash64(id, 2) & 4095 AS failures"
    )
    failure_masks = [row.failures for row in metrics_df.collect()]

    def count_kept(policy) -> int:
        failed_rules = [
            {name for name, bit in RULE_BITS.items() if mask & bit}
            for mask in failure_masks
        ]
        return sum(
            names.isdisjoint(policy.required) and len(names & {*policy.advisory}) <= 1
            for names in failed_rules
        )

    assert apply_policy(apply_policy(metrics_df, MINIMAL_POLICY)).where(
        "kept"
    ).count() == count_kept(STANDARD_POLICY)
    for row in compute_rule_ablations(metrics_df).collect():
        remaining_rules = {
            field: tuple({*getattr(STANDARD_POLICY, field)} - {row.rule})
            for field in ("required", "advisory")
        }
        assert row.regained == count_kept(
            replace(STANDARD_POLICY, **remaining_rules)
        ) - count_kept(STANDARD_POLICY)
        assert row.failed == sum(
            bool(mask & RULE_BITS[row.rule]) for mask in failure_masks
        )
        assert row.failed_alone == failure_masks.count(RULE_BITS[row.rule])
    transitions = {
        row[:2]: row[2]
        for row in compare_policies(
            metrics_df, MINIMAL_POLICY, STANDARD_POLICY
        ).collect()
    }
    assert (
        transitions[True, False]
        == count_kept(MINIMAL_POLICY) - count_kept(STANDARD_POLICY)
        and (False, True) not in transitions
    )


def test_texts_are_split_once_in_jvm_without_shuffle(spark, corpora):
    metrics_df = compute_quality_metrics(
        spark.read.parquet(f"{corpora['sample']}/documents.parquet")
    )
    plan = get_executed_plan(apply_policy(metrics_df).where("kept"))
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )
