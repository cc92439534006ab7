"""Tests for quality rule evaluation and filtering policies."""

from __future__ import annotations

from fleetwake.llm.quality import (
    BASE,
    STANDARD,
    STRICT,
    Policy,
    Rule,
    apply_policy,
    compute_rule_ablations,
    evaluate_rules,
)
from tests.llm.made_up import (
    EDGE_CASE_RECORDS,
    documents,
    generate_text,
    with_clashing_columns,
)

CLEAN_TEXT = generate_text(1, 80)

# Synthetic texts mapped to the rules they are designed to violate.
EXPECTED_VIOLATIONS = {
    CLEAN_TEXT: Rule(0),
    generate_text(2, 19): Rule.TOO_SHORT,
    f"{CLEAN_TEXT} {generate_text(1, 20)}": Rule.REPEATED_PASSAGES,
    CLEAN_TEXT.replace(" ", "# "): Rule.SYMBOLS,
    "\nmenu\n".join(generate_text(seed, 10) for seed in range(8)): Rule.REPEATED_LINES,
    " ".join(word * 4 for word in CLEAN_TEXT.split()): Rule.WORD_LENGTH,
    " ".join(str(1000 + number) for number in range(50)): Rule.FEW_LETTERS,
    CLEAN_TEXT.upper(): Rule.CAPITALS,
    CLEAN_TEXT.replace(" ", "! "): Rule.EXCLAMATIONS,
    "! ".join(word * 4 for word in CLEAN_TEXT.split()): Rule.EXCLAMATIONS
    | Rule.WORD_LENGTH,
    "spam " * 50: Rule.SMALL_VOCABULARY | Rule.REPEATED_PASSAGES,
    f"Stupid, {CLEAN_TEXT} (loser)": Rule.BLOCKED_WORDS,
    f"{CLEAN_TEXT} take out the trash": Rule(0),
}


def test_rules_set_failure_bits_and_policies_need_only_the_bitmask(spark):
    evaluated_df = evaluate_rules(documents(spark, enumerate(EXPECTED_VIOLATIONS)))
    assert {
        row.text: Rule(row.failures) for row in evaluated_df.collect()
    } == EXPECTED_VIOLATIONS

    def get_accepted_violations(policy):
        return {
            Rule(row.failures)
            for row in apply_policy(evaluated_df.select("failures"), policy)
            .filter("kept")
            .collect()
        }

    assert get_accepted_violations(STRICT) == {Rule(0)}
    assert get_accepted_violations(STANDARD) == {
        Rule(0),
        Rule.REPEATED_LINES,
        Rule.WORD_LENGTH,
        Rule.EXCLAMATIONS,
    }
    assert get_accepted_violations(BASE) == {
        rules for rules in EXPECTED_VIOLATIONS.values() if not rules & BASE.fatal
    }


def test_metrics_match_hand_computed_values(spark):
    ngram = "a b c d e f g h"
    texts = [
        f"{ngram} x {ngram}",
        "w " * 8,
        "w " * 9,
        "é#\n\n \né#\n \né# \n<|>",
        f"{ngram} i x {ngram} i y {ngram}",
    ]
    evaluated_df = evaluate_rules(documents(spark, enumerate(texts)))
    actual = evaluated_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert actual == [
        (17, 17, 0, 0, 16),
        (8, 8, 0, 0, 0),
        (9, 9, 0, 0, 9),
        (4, 9, 6, 1, 0),
        (28, 28, 0, 0, 26),
    ]


def test_ablations_match_policy_with_rule_removed(spark):
    evaluated_df = spark.createDataFrame(
        evaluate_rules(documents(spark, enumerate(EXPECTED_VIOLATIONS))).toArrow()
    )
    ablations = {
        row.rule: row
        for row in compute_rule_ablations(evaluated_df, [STANDARD]).collect()
    }
    for rule in Rule:
        ablated_policy = Policy("trial", STANDARD.fatal & ~rule, STANDARD.minor & ~rule)
        ablation = ablations[rule.name.lower()]
        assert ablation.kept + ablation.rescued == len(
            apply_policy(evaluated_df, ablated_policy).filter("kept").collect()
        )
        assert ablation.failing == sum(
            rule in rules for rules in EXPECTED_VIOLATIONS.values()
        )
    assert ablations["small_vocabulary"].implied == Rule.REPEATED_PASSAGES


def test_handles_edge_case_rows(spark):
    rows = apply_policy(
        evaluate_rules(with_clashing_columns(documents(spark, EDGE_CASE_RECORDS)))
    ).collect()
    assert [row.n_words for row in rows] == [
        len((text or "").split()) for _, text in EDGE_CASE_RECORDS
    ]
    assert all(row.kept == (row.n_words >= 20) and row.key == "mine" for row in rows)
    assert (
        compute_rule_ablations(
            evaluate_rules(documents(spark, []), blocked_words=[])
        ).collect()
        == []
    )


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(spark, corpus_dir):
    filtered_df = apply_policy(
        evaluate_rules(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    ).filter("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert sum("regexp_replace" in line for line in plan.splitlines()) == 1
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
