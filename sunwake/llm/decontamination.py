"""Benchmark decontamination using a positional inverted index, implemented in pure Spark SQL.

The corpus is tokenized once and its postings are materialized. Each phrase search starts from the posting list of its
rarest term, shifted by that term's offset, and intersects it with the posting list of the second rarest. Only the few
remaining candidate positions are checked against the long posting lists of its common terms.

Benchmarks often repeat one prompt across thousands of items, so phrases are deduplicated before searching. Item ids
are joined back at the end, once per document and distinct set of items.
"""

import string

from pyspark.sql import DataFrame

from sunwake.functions.sql import literal, named
from sunwake.llm.corpus import (
    DOC_KEY,
    Materializer,
    materialize_lookup,
    join_documents,
    materialize_with_metrics,
    stored,
    select_texts,
    exclude_documents,
    workspace,
)
from sunwake.operators.joins import broadcast_if_small, join_lookup

WINDOW_WORDS = 13
MAX_WINDOW_WORDS = 64
MIN_HIT_PERCENT = 5

_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Sentinel term (the empty word) appended to every text. Its position equals the word count.
_END_TERM = "xxhash64('')"
_MATCH_KEY = (*DOC_KEY, "phrase", "size", "start")
_POSITION_BIN_WORDS = 32


def build_index(
    docs: DataFrame,
    phrases: DataFrame | None = None,
    materialize: Materializer = stored,
) -> DataFrame:
    """Build and materialize the postings of a corpus: document key, ``term`` and zero-based ``position``.

    A word is a run of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased. Its term is a 64-bit
    hash. If ``phrases`` is given, only the posting lists needed to search for them are kept.
    """
    postings = _explode_terms(select_texts(docs), *DOC_KEY)
    if phrases is not None:
        end_term = docs.sparkSession.range(1).selectExpr(_END_TERM)
        vocabulary = (
            phrases.selectExpr("explode(terms) AS term").union(end_term).distinct()
        )
        postings = postings.join(
            materialize_lookup(vocabulary, materialize), "term", "left_semi"
        )
    return materialize(postings)


def extract_benchmark_phrases(
    benchmark: DataFrame, window: int = WINDOW_WORDS, materialize: Materializer = stored
) -> DataFrame:
    """Return distinct rows of ``item_id`` (cast to string), ``phrase`` hash and ``terms``.

    A phrase is an n-gram of ``window`` words from an item's ``text``. A shorter, non-empty item is a single phrase.
    """
    if not 1 <= window <= MAX_WINDOW_WORDS:
        raise ValueError(f"a window has 1 to {MAX_WINDOW_WORDS} words")
    words_expr = f"regexp_extract_all(string(text), {literal(_WORD_PATTERN)}, 0)"
    items = benchmark.selectExpr(
        "string(item_id) AS item_id",
        f"transform({words_expr}, word -> {_hash_term('word')}) AS terms",
    )
    ngrams_expr = f"transform(sequence(1, greatest(size(terms) - {window - 1}, 1)), start -> slice(terms, start, {window}))"
    ngrams = items.where("size(terms) > 0").selectExpr(
        "item_id", f"explode({ngrams_expr}) AS terms"
    )
    return materialize(
        ngrams.distinct().selectExpr("item_id", "xxhash64(terms) AS phrase", "terms")
    )


def search(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    materialize: Materializer = stored,
) -> DataFrame:
    """Return every phrase match: document key, ``phrase``, ``first`` and ``last`` position, and an ``exact`` flag.

    A positive ``slop`` also returns proximity matches, where each word is within ``slop`` positions of its expected
    position relative to the rarest word (the earliest, on ties). Such a match spans all words within that tolerance.
    """
    ranked_terms, metrics = materialize_with_metrics(
        _rank_terms_by_rarity(index, phrases),
        materialize,
        slots="count(*)",
        phrases="count_if(rarity = 1)",
    )
    rarest_terms = broadcast_if_small(
        ranked_terms.where("rarity = 1").drop("rarity"), metrics["phrases"]
    )
    anchors = index.join(rarest_terms, "term").selectExpr(
        *DOC_KEY, "phrase", "size", "position - offset AS start", "next.*"
    )
    next_postings = index.join(rarest_terms.select("next.term"), "term", "left_semi")
    filtered_anchors = _range_join_postings(
        anchors,
        next_postings,
        f"start + offset - {slop}",
        f"start + offset + {slop}",
        "left_semi",
        "term",
    )
    candidates = materialize(filtered_anchors.select(*_MATCH_KEY).distinct())
    candidate_postings = join_documents(
        index,
        materialize_lookup(candidates.select(*DOC_KEY).distinct(), materialize),
        "left_semi",
    )
    phrase_terms = broadcast_if_small(
        ranked_terms.select("phrase", "offset", "term"), metrics["slots"]
    )
    aggregates = named(
        complete="bit_count(bit_or(shiftleft(1L, offset))) = size",
        exact="bit_count(bit_or(shiftleft(bigint(position = start + offset), offset))) = size",
        first="min(position)",
        last="max(position)",
    )
    nearby_postings = _range_join_postings(
        candidates,
        candidate_postings,
        f"start - {slop}",
        f"start + size - 1 + {slop}",
        "inner",
    )
    term_matches = nearby_postings.join(phrase_terms, ["phrase", "term"]).where(
        f"abs(position - start - offset) <= {slop}"
    )
    matches = term_matches.groupBy(*_MATCH_KEY).agg(*aggregates)
    span_exprs = (
        "if(exact, start, first) AS first",
        "if(exact, start + size - 1, last) AS last",
    )
    return matches.where("complete").selectExpr(
        *DOC_KEY, "phrase", *span_exprs, "exact"
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Report benchmark contamination for every input row, including duplicates.

    The result has the document key, ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and ``contaminated``.
    A hit is a word covered by an exact match. A document is contaminated if it has hits and they make up at least
    ``min_hit_percent`` of its words. ``n_near``, ``near_item_ids`` and ``suspect`` are the equivalents that also count
    proximity matches. Texts are never truncated, and a null text has no words. An item with a null id produces hits
    but is not listed. Other columns in both tables are ignored.
    """
    with workspace() as materialize:
        phrases, index, matches = _index_and_search(
            docs, benchmark, window, slop, materialize
        )
        report = join_documents(
            _compute_hit_coverage(index, matches, min_hit_percent),
            _collect_matched_items(matches, phrases, materialize),
            "left",
        )
        exact_columns = (
            "n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "contaminated",
        )
        near_columns = (
            "n_near",
            "coalesce(near_item_ids, array()) AS near_item_ids",
            "suspect",
        )
        return stored(
            report.selectExpr(*DOC_KEY, "n_words", *exact_columns, *near_columns)
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop contaminated rows from ``docs``, and suspect rows too if ``slop`` is set. All columns are preserved."""
    with workspace() as materialize:
        _, index, matches = _index_and_search(
            docs, benchmark, window, slop, materialize
        )
        return exclude_documents(
            docs,
            _compute_hit_coverage(index, matches, MIN_HIT_PERCENT).where("suspect"),
        )


def _index_and_search(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    slop: int,
    materialize: Materializer,
) -> tuple[DataFrame, ...]:
    phrases = extract_benchmark_phrases(benchmark, window, materialize)
    index = build_index(docs, phrases, materialize)
    return phrases, index, materialize(search(index, phrases, slop, materialize))


def _compute_hit_coverage(
    index: DataFrame, matches: DataFrame, min_hit_percent: int
) -> DataFrame:
    """Compute each document's word count, the words covered by matches, and whether they reach the threshold."""
    preceding_window = f"PARTITION BY {', '.join(DOC_KEY)} ORDER BY first, last ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    def count_newly_covered(condition: str) -> str:
        covered_end = f"greatest(first - 1, max(if({condition}, last, null)) OVER ({preceding_window}))"
        return f"if({condition}, greatest(last - {covered_end}, 0), 0)"

    increments = matches.selectExpr(
        *DOC_KEY,
        f"{count_newly_covered('exact')} AS hit",
        f"{count_newly_covered('true')} AS near",
    )
    hits = increments.groupBy(*DOC_KEY).agg(
        *named(hit="nullif(sum(hit), 0)", near="sum(near)")
    )
    word_counts = index.where(f"term = {_END_TERM}").selectExpr(
        *DOC_KEY, "bigint(position) AS n_words"
    )
    return join_documents(word_counts, hits, "left").selectExpr(
        *DOC_KEY,
        "n_words",
        "coalesce(hit, 0) AS n_hit",
        "coalesce(near, 0) AS n_near",
        f"(100 * hit >= {min_hit_percent} * n_words) IS TRUE AS contaminated",
        f"(100 * near >= {min_hit_percent} * n_words) IS TRUE AS suspect",
    )


def _collect_matched_items(
    matches: DataFrame, phrases: DataFrame, materialize: Materializer
) -> DataFrame:
    """Collect the matched item ids per document. Phrases with the same set of items share a ``source`` hash."""
    phrase_sources = materialize_lookup(
        phrases.groupBy("phrase").agg(*named(source="bit_xor(xxhash64(item_id))")),
        materialize,
    )
    source_items = (
        phrases.join(phrase_sources, "phrase").select("source", "item_id").distinct()
    )
    matched_sources = (
        matches.join(phrase_sources, "phrase")
        .groupBy(*DOC_KEY, "source")
        .agg(*named(exact="any(exact)"))
    )
    aggregates = named(
        item_ids="sort_array(collect_set(item_id) FILTER (WHERE exact))",
        near_item_ids="sort_array(collect_set(item_id))",
    )
    return (
        matched_sources.join(source_items, "source").groupBy(*DOC_KEY).agg(*aggregates)
    )


def _hash_term(word: str) -> str:
    """Build the SQL that hashes a word. ``lower`` is fast but affects other scripts, so only ASCII words use it."""
    translated = (
        f"translate({word}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"xxhash64(if(octet_length({word}) = length({word}), lower({word}), {translated}))"


def _explode_terms(df: DataFrame, *extra_columns: str) -> DataFrame:
    words_expr = (
        f"array_append(regexp_extract_all(text, {literal(_WORD_PATTERN)}, 0), '')"
    )
    exploded = df.selectExpr(
        *extra_columns, f"posexplode({words_expr}) AS (position, word)"
    )
    return exploded.selectExpr(
        *extra_columns, f"{_hash_term('word')} AS term", "position"
    )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Rank each phrase's terms by ``rarity``, from 1, and add the ``next`` rarest term (itself, for the last one)."""
    distinct_phrases = phrases.select("phrase", "terms").distinct()
    phrase_terms = distinct_phrases.selectExpr(
        "phrase", "size(terms) AS size", "posexplode(terms) AS (offset, term)"
    )
    with_counts = join_lookup(phrase_terms, index.groupBy("term").count(), ["term"])
    rarity_window = "OVER (PARTITION BY phrase ORDER BY count NULLS FIRST, offset)"
    next_expr = (
        f"nvl(lead(struct(offset, term)) {rarity_window}, struct(offset, term)) AS next"
    )
    return with_counts.selectExpr(
        "phrase",
        "size",
        "offset",
        "term",
        f"row_number() {rarity_window} AS rarity",
        next_expr,
    )


def _range_join_postings(
    candidates: DataFrame,
    postings: DataFrame,
    low: str,
    high: str,
    how: str,
    *extra_keys: str,
) -> DataFrame:
    """Range join to the same document's postings from ``low`` to ``high``, using position bins as a join key."""
    binned_candidates = candidates.selectExpr(
        "*", f"explode(sequence({_position_bin(low)}, {_position_bin(high)})) AS cell"
    )
    binned_postings = postings.selectExpr("*", f"{_position_bin('position')} AS cell")
    return join_documents(
        binned_candidates,
        binned_postings,
        how,
        [*extra_keys, "cell"],
        f"position >= {low} AND position <= {high}",
    )


def _position_bin(position: str) -> str:
    return f"({position}) DIV {_POSITION_BIN_WORDS}"
