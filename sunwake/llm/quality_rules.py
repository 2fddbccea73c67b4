"""Rule-based text quality filtering: metrics are computed once, and later decisions read only a failure bitmask.

`compute_quality_metrics` is the only pass over the texts and needs no shuffle. Persist its result; a `Policy` is
then evaluated as a pair of bitmasks, and `compute_rule_ablations` derives each rule's contribution from the counts
of the distinct failure bitmasks.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from sunwake.functions.sql import array, bind, literal, named
from sunwake.llm.corpus import select_texts
from sunwake.operators.joins import broadcast_if_small

REPEAT_WINDOW = 5

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


class Rule(NamedTuple):
    name: str
    fails_when: str


# A rule's bit position is its index here. Persisted metrics depend on this order, so append new rules at the end.
RULES = (
    Rule("too_short", "n_words < 10"),
    Rule("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbol_heavy", "100 * n_symbols > 10 * word_chars"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 12 * n_words"),
    Rule("few_distinct_words", "n_distinct_words * n_distinct_words < n_words"),
    Rule("exclamations", "2 * n_exclamations > n_words"),
    Rule("bullet_lines", "100 * n_bullet_lines > 90 * n_lines"),
    Rule("trailing_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule("broken_encoding", "100 * n_replacement_chars > word_chars"),
    Rule("menu_separators", "4 * n_separators > n_words"),
)
RULE_BITS = {rule.name: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """Filter policy that keeps documents failing no ``required`` rule and at most ``tolerance`` ``advisory`` rules."""

    version: int
    required: tuple[str, ...]
    advisory: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures_expr: str = "failures") -> str:
        required_mask, advisory_mask = (
            sum(RULE_BITS[name] for name in set(names))
            for names in (self.required, self.advisory)
        )
        return f"(({failures_expr} & {required_mask}L) = 0 AND bit_count({failures_expr} & {advisory_mask}L) <= {self.tolerance})"


MINIMAL_POLICY = Policy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    2,
    (
        *MINIMAL_POLICY.required,
        "symbol_heavy",
        "few_distinct_words",
        "exclamations",
        "broken_encoding",
        "menu_separators",
    ),
    (
        "repeated_lines",
        "short_words",
        "long_words",
        "bullet_lines",
        "trailing_ellipses",
    ),
    tolerance=1,
)


def compute_quality_metrics(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, the metrics used by `RULES`, and a ``failures`` bitmask (one bit per rule) for each row.

    Rows are not deduplicated. Words are split on ASCII whitespace, and only lines containing a word are counted.
    Texts are never truncated; a null or empty text has 0 for every metric and fails only ``too_short``. Other input
    columns are ignored.
    """
    tokenized_df = select_texts(docs_df).selectExpr(
        "doc_id",
        "text",
        f"regexp_extract_all(text, {literal(_WORD)}, 0) AS words",
        f"filter(split(text, '\\n'), line -> line RLIKE {literal(_WORD)}) AS lines",
    )
    bullet_pattern = literal(r"^\s*[-*•]\s")
    ends_with_ellipsis = "endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')"
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": _count_chars_sql(_SYMBOLS),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words_sql("words"),
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(words))",
        "n_exclamations": _count_chars_sql("!"),
        "n_separators": _count_chars_sql("|"),
        "n_replacement_chars": _count_chars_sql("\N{REPLACEMENT CHARACTER}"),
        "n_bullet_lines": f"size(filter(lines, line -> line RLIKE {bullet_pattern}))",
        "n_ellipsis_lines": f"size(filter(lines, line -> {ends_with_ellipsis}))",
    }
    # The inline() generator blocks predicate pushdown, which would recompute the metrics in downstream filters.
    struct_fields = ", ".join(
        f"bigint({expr}) AS {name}" for name, expr in metric_exprs.items()
    )
    metrics_df = tokenized_df.selectExpr(
        "doc_id", f"inline(array(struct({struct_fields})))"
    )
    failures_expr = " | ".join(
        f"if({rule.fails_when}, {RULE_BITS[rule.name]}L, 0L)" for rule in RULES
    )
    return metrics_df.selectExpr("*", f"{failures_expr} AS failures")


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Evaluate the policy, adding or replacing the ``kept`` and ``policy_version`` columns."""
    policy_exprs = (f"{policy.keeps()} AS kept", f"{policy.version} AS policy_version")
    return metrics_df.drop("kept", "policy_version").selectExpr("*", *policy_exprs)


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it, fail only it, and would be recovered by removing it.

    ``always_with`` is the bitmask of the other rules that fail whenever this one does; it is null if no document
    fails this rule.
    """
    rules_array = array(
        f"struct({literal(name)} AS rule, {bit}L AS bit)"
        for name, bit in RULE_BITS.items()
    )
    bitmask_counts_df = (
        metrics_df.groupBy("failures").count().selectExpr("*", f"inline({rules_array})")
    )
    return bitmask_counts_df.groupBy("rule").agg(
        *named(
            failed="sum(if((failures & bit) != 0, count, 0))",
            failed_alone="sum(if(failures = bit, count, 0))",
            regained=f"sum(if({policy.keeps('failures & ~bit')} AND NOT {policy.keeps()}, count, 0))",
            always_with="bit_and(if((failures & bit) != 0, failures & ~bit, null))",
        )
    )


def explain_rejections(
    metrics_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Run `apply_policy` on persisted metrics and add the rule that caused each rejection, with its overall impact.

    ``decisive_rule`` is the first rule whose removal would make the policy keep the document, and ``regained`` is the
    total number of documents that removing it would recover. Both are null if there is no such rule.
    """
    when_clauses = (
        f"WHEN {policy.keeps(f'failures & ~{bit}L')} THEN {literal(name)}"
        for name, bit in RULE_BITS.items()
    )
    evaluated_df = apply_policy(metrics_df.drop("decisive_rule", "regained"), policy)
    explained_df = evaluated_df.selectExpr(
        "*", f"CASE WHEN kept THEN null {' '.join(when_clauses)} END AS decisive_rule"
    )
    ablations_df = broadcast_if_small(
        compute_rule_ablations(metrics_df, policy).selectExpr(
            "rule AS decisive_rule", "regained"
        ),
        len(RULES),
    )
    return explained_df.join(ablations_df, "decisive_rule", "left").select(
        *explained_df.columns, "regained"
    )


def compare_policies(
    metrics_df: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Return the document ``count`` grouped by ``kept_before`` (old policy) and ``kept_after`` (new policy)."""
    return metrics_df.groupBy(
        *named(kept_before=old_policy.keeps(), kept_after=new_policy.keeps())
    ).count()


def _count_chars_sql(characters: str) -> str:
    count_exprs = (
        f"(octet_length(text) - octet_length(replace(text, {literal(character)}))) DIV {len(character.encode())}"
        for character in characters
    )
    return " + ".join(count_exprs)


def _count_repeated_words_sql(words_col: str) -> str:
    """Build SQL that counts the words covered by a repeated n-gram of `REPEAT_WINDOW` words.

    Each n-gram's hash and start offset are packed into a bigint and sorted to find candidate duplicates cheaply;
    only the candidates are compared as text.
    """
    ngram_words = ", ".join(
        f"{words_col}[start + {offset}]" for offset in range(REPEAT_WINDOW)
    )
    start_offsets = f"sequence(0, size({words_col}) - {REPEAT_WINDOW})"
    packed_hashes = f"transform({start_offsets}, start -> shiftleft(bigint(hash({ngram_words})), 32) | start)"
    candidate_starts = f"transform({_filter_duplicates_sql(packed_hashes, 'shiftright({}, 32)')}, entry -> int(entry & {2**31 - 1}))"
    candidate_ngrams = f"transform({candidate_starts}, start -> named_struct('phrase', concat_ws(' ', {ngram_words}), 'start', start))"
    to_word_positions = (
        f"entry -> sequence(entry.start, entry.start + {REPEAT_WINDOW - 1})"
    )
    count_expr = f"size(array_distinct(flatten(transform({_filter_duplicates_sql(candidate_ngrams, '{}.phrase')}, {to_word_positions}))))"
    return f"if(size({words_col}) > {REPEAT_WINDOW}, {count_expr}, 0)"


def _filter_duplicates_sql(array_expr: str, key: str) -> str:
    """Build SQL that keeps the array elements whose key occurs more than once.

    ``key`` is a format template that must extract an element's leading part, so that equal keys sort together.
    """
    prev_key, current_key, next_key = (
        key.format(element)
        for element in ("get(sorted, place - 1)", "entry", "get(sorted, place + 1)")
    )
    duplicates_expr = f"filter(sorted, (entry, place) -> {current_key} <=> {prev_key} OR {current_key} <=> {next_key})"
    return bind("sorted", f"sort_array({array_expr})", duplicates_expr)
