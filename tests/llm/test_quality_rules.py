"""Tests for the heuristic quality rules against hand-computed counts and outcomes."""

from searchtide.llm.quality_rules import Rule, apply_rules
from searchtide.llm.queries import rule_verdicts
from tests.llm.support import collect_by_id, documents, generate_text
from tests.support import get_physical_plan


def test_computes_text_statistics(spark):
    texts = ["é🌊 a|b\x0b<c> d", "x\n \nx\n \nx \nx", "w " * 9, "w " * 8, "", None]
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert collect_by_id(apply_rules(documents(spark, texts)), *count_columns) == {
        0: (3, 10, 3, 0, 0),
        1: (4, 4, 0, 2, 0),
        2: (9, 9, 0, 0, 9),
        3: (8, 8, 0, 0, 0),
        4: (0, 0, 0, 0, 0),
        5: (0, 0, 0, 0, 0),
    }


def test_each_rule_flags_its_violation_and_limits_are_inclusive(spark):
    valid_text = f"The {generate_text(0, 17)} of it"
    passage = generate_text(1, 9)
    cases = {
        valid_text: [],
        valid_text.removeprefix("The"): ["too_short"],
        f"{passage} {valid_text} {generate_text(2, 22)} {passage}": [],
        f"{passage} {valid_text} {generate_text(2, 21)} {passage}": [
            "repeated_passages"
        ],
        f"{valid_text} {'z' * 200}": ["word_length"],
        f"{valid_text}##": [],
        f"{valid_text}###": ["symbols"],
        generate_text(3, 50): ["few_stop_words"],
        valid_text.upper(): ["few_lower_case_words"],
        f"{valid_text}\nagain\nagain\nagain": ["repeated_lines"],
        f" - {valid_text}": ["bullet_lines"],
        f"{valid_text}...\r\n": ["cut_off_lines"],
        None: ["too_short"],
    }
    actual = collect_by_id(apply_rules(documents(spark, cases)), "failed_rules", "kept")
    assert actual == {
        doc_id: (failed, not failed) for doc_id, failed in enumerate(cases.values())
    }


def test_accepts_custom_rules(spark):
    rules = [Rule("too_long", "n_words", at_most=2)]
    result = apply_rules(documents(spark, ["a b", "a b c"]), rules, base_rules=[])
    assert collect_by_id(result, "base_failed", "kept") == {
        0: (False, True),
        1: (False, False),
    }


def test_plan_is_projection_only_and_splits_words_once(spark, sample_dir):
    plan = get_physical_plan(rule_verdicts(spark, sample_dir))
    assert not any(node in plan for node in ("Exchange", "Python", "Generate"))
    assert plan.count("array_remove") == 1
