"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Signatures come from `kernels.pigeonhole`. The join has four steps:

1. Deduplicate documents with identical shingle sets.
2. Count the segment signatures of all sets, and prune every set with more unique segments than a similar set could
   differ in. In most corpora this prunes nearly all sets.
3. Count the one-deletion neighbourhoods of the remaining sets. Index these sets by segment and neighbourhood, and
   probe the index with the keys that the counts show to be cheapest.
4. Verify the candidate pairs with an exact, word-level comparison in `verification`.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame

from sunwake.functions.sql import named
from sunwake.llm.corpus import (
    DOC_KEY,
    Materializer,
    join_documents,
    map_in_arrow,
    materialize_with_metrics,
    stored,
    select_texts,
    with_row_struct,
    workspace,
)
from sunwake.llm.kernels.blocks import KEY_BLOCK_SCHEMA, Route, listed_key_blocks
from sunwake.llm.kernels.pigeonhole import Scheme
from sunwake.llm.shared_keys import plan_route, shared_keys
from sunwake.llm.verification import PART_SHINGLES, Verifier
from sunwake.operators.components import find_component_roots
from sunwake.operators.joins import broadcast_if_small, join_lookup

SHINGLE_WIDTH = 5
JACCARD_THRESHOLD = 0.8

_SET_KEY = ["owner", "digest"]
_FINGERPRINT_SCHEMA = (
    "doc_id long, text_key long, n_shingles long, owner long, digest long"
)
_DOC_SORT_KEY = "struct(doc_id IS NULL AS unnamed, doc_id, text_key)"
_SHINGLES_PER_MEMBER = 100
_KEYS_PER_BUCKET = 500_000


def similarity_components(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = JACCARD_THRESHOLD,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    The result has each document's key, ``n_shingles``, ``set_id``, ``component_id`` and ``leads``, which flags the
    component's representative. Two documents are connected if the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``threshold``. A shorter text is a single shingle, and a text that is null or has no words
    matches nothing. ``set_id`` is the minimum ``doc_id`` with the same shingle set, and ``component_id`` the minimum
    in the component; a null id is used only if there is no other. Duplicate rows get identical results, texts are
    never truncated, and other columns are ignored. ``part_shingles`` limits task size and does not affect the result.
    """
    with workspace() as materialize:
        return stored(
            _assign_components(
                docs, _build_scheme(width, threshold), part_shingles, materialize
            )
        )


def similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = JACCARD_THRESHOLD,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Return each pair of distinct, similar shingle sets once, as ``set_id`` and a greater ``other_set_id``.

    Use `similarity_components` to map sets to documents. The number of pairs is quadratic in the size of a
    near-duplicate cluster, so prefer components when they are sufficient.
    """
    scheme = _build_scheme(width, threshold)
    with workspace() as materialize:
        _, candidates = _find_candidates(docs, scheme, materialize)
        edges = Verifier(candidates, scheme, part_shingles, materialize).links()
        doc_pairs = edges.join(candidates.select("id", "first"), "id").join(
            candidates.selectExpr("id AS other", "first AS second"), "other"
        )
        pair_exprs = (
            "least(first, second).doc_id AS set_id",
            "greatest(first, second).doc_id AS other_set_id",
        )
        return stored(doc_pairs.selectExpr(*pair_exprs))


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Keep each component's representative row, with all its columns. If that row is duplicated, keep one copy."""
    with workspace() as materialize:
        components = _assign_components(
            docs, _build_scheme(width, threshold), PART_SHINGLES, materialize
        )
        duplicates = (
            components.groupBy(*DOC_KEY, "leads")
            .count()
            .where("NOT leads OR count > 1")
        )
        duplicates, metrics = materialize_with_metrics(
            duplicates, rows="count(*)", repeated="count_if(leads)"
        )
    unique_docs = join_documents(
        with_row_struct(docs),
        broadcast_if_small(duplicates.select(*DOC_KEY), metrics["rows"]),
        "left_anti",
    )
    if not metrics["repeated"]:
        return unique_docs.select("row.*")
    repeated_keys = broadcast_if_small(
        duplicates.where("leads").select(*DOC_KEY), metrics["repeated"]
    )
    repeated_docs = join_documents(with_row_struct(docs), repeated_keys, "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates(list(DOC_KEY))).select(
        "row.*"
    )


def _build_scheme(width: int, threshold: float) -> Scheme:
    if width < 1 or not 0.1 <= threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be from 0.1 to 1"
        )
    return Scheme.of(width, Fraction(threshold).limit_denominator(10_000))


def _assign_components(
    docs: DataFrame, scheme: Scheme, part_shingles: int, materialize: Materializer
) -> DataFrame:
    fingerprints, candidates = _find_candidates(docs, scheme, materialize)
    roots = find_component_roots(
        Verifier(candidates, scheme, part_shingles, materialize).connections()
    ).toDF("id", "root")
    with_roots = materialize(
        candidates.join(roots, "id", "left").selectExpr(
            *_SET_KEY, "first", "coalesce(root, id) AS root"
        )
    )
    leaders = join_lookup(
        with_roots,
        with_roots.groupBy("root").agg(*named(leader="min(first)")),
        ["root"],
    )
    sets = (
        _deduplicate_sets(fingerprints)
        .select(*_SET_KEY, "first")
        .join(leaders.select(*_SET_KEY, "leader"), _SET_KEY, "left")
    )
    assignments = join_lookup(
        fingerprints,
        sets.selectExpr(*_SET_KEY, "first", "coalesce(leader, first) AS leader"),
        _SET_KEY,
    )
    return assignments.selectExpr(
        *DOC_KEY,
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS set_id",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "leader IS NULL OR leader.doc_id <=> doc_id AND leader.text_key = text_key AS leads",
    )


def _deduplicate_sets(fingerprints: DataFrame) -> DataFrame:
    """Return one row per non-empty shingle set, with its ``first`` document."""
    return (
        fingerprints.where("n_shingles > 0")
        .groupBy(*_SET_KEY, "n_shingles", "needed")
        .agg(*named(first=f"min({_DOC_SORT_KEY})"))
    )


def _find_candidates(
    docs: DataFrame, scheme: Scheme, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprints of all documents and the distinct sets that may be similar to another set."""
    texts = select_texts(docs)

    def materialize_and_plan_route(
        df: DataFrame, key_count_expr: str, materializer: Materializer
    ) -> tuple[DataFrame, Route]:
        df, metrics = materialize_with_metrics(
            df, materializer, keys=f"sum({key_count_expr})"
        )
        return df, plan_route(docs.sparkSession, metrics["keys"] // _KEYS_PER_BUCKET)

    fingerprints = map_in_arrow(
        texts,
        scheme.fingerprints,
        f"{_FINGERPRINT_SCHEMA}, n_segments long, needed long",
    )
    fingerprints, route = materialize_and_plan_route(
        fingerprints, "n_segments", materialize
    )
    with workspace() as materialize_temp:
        prefiltered, metrics = materialize_with_metrics(
            _filter_by_combined_bands(texts, fingerprints, scheme, route),
            materialize_temp,
            rows="count(*)",
        )
        candidates, route = materialize_and_plan_route(
            _filter_by_single_band(texts, prefiltered, metrics["rows"], scheme),
            "size(keys)",
            materialize_temp,
        )
        return fingerprints, materialize(
            _build_verification_groups(
                materialize_temp(_build_set_index(candidates, scheme, route))
            )
        )


def _filter_by_combined_bands(
    texts: DataFrame, fingerprints: DataFrame, scheme: Scheme, route: Route
) -> DataFrame:
    """Keep the distinct sets with enough shared segments across both bands, each keyed by its first document."""
    blocks = map_in_arrow(
        texts.select("text"),
        partial(scheme.signature_blocks, route=route),
        KEY_BLOCK_SCHEMA,
    )
    with_shared_keys = _deduplicate_sets(fingerprints).join(
        shared_keys(blocks, route), "owner"
    )
    extra_columns = ("n_shingles", *_SET_KEY, "shared_keys", "shared_counts")
    return with_shared_keys.where("size(shared_keys) >= needed").select(
        "first.doc_id", "first.text_key", *extra_columns
    )


def _filter_by_single_band(
    texts: DataFrame, candidates: DataFrame, candidate_count: int, scheme: Scheme
) -> DataFrame:
    """Keep the candidates with enough shared segments in a single band, and attach their text."""
    candidate_texts = join_documents(
        texts,
        broadcast_if_small(candidates.select(*DOC_KEY), candidate_count),
        "left_semi",
    )
    with_texts = join_documents(
        candidate_texts.dropDuplicates(list(DOC_KEY)), candidates
    ).select(*candidates.columns, "text")
    return map_in_arrow(
        with_texts, scheme.screened, f"{with_texts.schema.toDDL()}, keys array<long>"
    )


def _build_set_index(candidates: DataFrame, scheme: Scheme, route: Route) -> DataFrame:
    """Compute the ``postings`` and ``probes`` of each set and assign it a numeric ``id``."""
    blocks = map_in_arrow(
        candidates.select("owner", "keys"),
        partial(listed_key_blocks, route=route),
        KEY_BLOCK_SCHEMA,
    )
    neighbourhood_counts = shared_keys(blocks, route).toDF(
        "owner", "near_keys", "near_counts"
    )
    with_counts = candidates.join(neighbourhood_counts, "owner", "left").select(
        *candidates.drop("keys").columns, "near_keys", "near_counts"
    )
    schema = (
        f"{_FINGERPRINT_SCHEMA}, text string, postings array<long>, probes array<long>"
    )
    return map_in_arrow(with_counts, scheme.index_entries, schema).selectExpr(
        "*", "monotonically_increasing_id() AS id"
    )


def _build_verification_groups(index: DataFrame) -> DataFrame:
    """Build the input rows for a `Verifier`. A set's ``keys`` are its probes plus its postings probed by other sets.

    Each set is assigned to the ``group`` that probes it most often. Each key counts towards its lowest probing id, so
    a cluster of near-duplicates ends up in only a few groups.
    """
    probes = index.selectExpr("id", "explode(probes) AS key")
    probe_id_bounds = probes.groupBy("key").agg(
        *named(least="min(id)", greatest="max(id)")
    )
    hits = join_lookup(
        index.selectExpr("id", "explode(postings) AS key"),
        probe_id_bounds,
        ["key"],
        "inner",
    )
    non_self_hits = hits.where("id != least OR id != greatest")
    hits_per_set = non_self_hits.groupBy("id").agg(
        *named(held="collect_list(key & ~1L)", prober="mode(least, true)")
    )
    return index.join(hits_per_set, "id", "left").selectExpr(
        "id",
        *_SET_KEY,
        f"{_DOC_SORT_KEY} AS first",
        f"n_shingles + {_SHINGLES_PER_MEMBER} AS weight",
        "text",
        "concat(transform(probes, key -> key | 1L), coalesce(held, array())) AS keys",
        "least(id, prober) AS group",
    )
