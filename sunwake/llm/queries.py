"""Queries that run each operator with production settings, as functions of ``(spark, data_dir)``.

The directory contains ``documents``, ``labels``, ``benchmark``, ``conversations``, ``pages`` and ``embeddings``.
Large outputs such as token ids and texts are reduced to counts and checksums so that runs are easy to compare.
"""

from pyspark.sql import DataFrame, SparkSession

from sunwake.functions.sql import literal
from sunwake.llm import (
    alignment,
    chat,
    decontamination,
    jaccard_join,
    licenses,
    packing,
    quality_model,
    quality_rules,
    repeats,
    secrets,
    token_files,
    warc,
    whitening,
)
from sunwake.llm.corpus import stored, workspace
from sunwake.llm.tokenizing import load_encoder
from sunwake.sources.dataset import read_repartitioned, read_table
from sunwake.sources.scratch import new_scratch_path

HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"
BASE_LICENSE_PHRASES = ("cc by", "general public license", "all rights reserved")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's position and checksum."""
    path = new_scratch_path(spark, "tokens")
    token_files.write_tokens(
        _read_documents(spark, data_dir),
        path,
        load_encoder("word_bpe_49k.json", end_id=2),
    )
    return token_files.read_tokens(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score each document, holding out 20% of the documents' labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    model = quality_model.fit_quality_model(docs, load_training_labels(spark, data_dir))
    prediction_expr = f"int(score >= {quality_model.MIN_SCORE}D) AS predicted"
    return quality_model.score_quality(docs, model).selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", prediction_expr
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates at a Jaccard threshold of 0.9 over three-word shingles."""
    components_df = jaccard_join.similarity_components(
        _read_documents(spark, data_dir), width=3, threshold=0.9
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "set_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = packing.split_into_pieces(
        _read_documents(spark, data_dir), load_encoder("byte_bpe_50k.json", end_id=0)
    )
    return packing.pack_pieces(
        pieces.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a checksum of the remainder."""
    return repeats.remove_duplicate_spans(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by benchmark 13-grams, and summarize the matching items.

    The last three columns also include near matches, where words are shifted by up to two positions.
    """
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.detect_contamination(
        _read_documents(spark, data_dir), benchmark_df, slop=2
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "n_near",
        "bigint(size(near_item_ids)) AS n_near_items",
        "suspect",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. The three base phrases always count, even inside a longer match."""
    rules = licenses.load_rules()
    base_rule_indices = literal(
        [
            index
            for index, rule in enumerate(rules)
            if rule.pattern in BASE_LICENSE_PHRASES
        ]
    )
    scanned_df = licenses.scan_licenses(_read_documents(spark, data_dir), rules)
    with_base_df = scanned_df.selectExpr(
        "*",
        f"filter(detections, found -> array_contains({base_rule_indices}, found.rule)) AS base",
    )
    return with_base_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, minimal-policy failure flag, and standard-policy outcome and rejection reason."""
    explained_df = quality_rules.explain_rejections(
        _materialize_quality_metrics(spark, data_dir)
    )
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed_expr = f"NOT {quality_rules.MINIMAL_POLICY.keeps()} AS base_failed"
    return explained_df.selectExpr(
        *leading_cols,
        base_failed_expr,
        "kept",
        f"* EXCEPT ({', '.join(leading_cols)}, kept)",
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality rule, count the documents that fail it and those the standard policy would keep without it."""
    return quality_rules.compute_rule_ablations(
        _materialize_quality_metrics(spark, data_dir)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, with counts and a checksum for the basic detectors.

    A basic finding spans its entire match, so the span of an assignment includes the variable name.
    """

    def format_findings_sql(findings_sql: str) -> str:
        return f"array_join(transform({findings_sql}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    kinds = [detector.kind for detector in secrets.BASIC_DETECTORS]
    return secrets.scan_secrets(
        _read_documents(spark, data_dir), whole_matches=True
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, found -> found.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_findings_sql(f'filter(findings, found -> found.rank < {len(kinds)})')}, 256) AS base_sha256",
        f"{format_findings_sql('findings')} AS spans",
        "bigint(size(filter(findings, found -> found.linked))) AS n_linked",
    )


def rendered_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, as text with loss spans and token ids with a mask."""
    encoder = load_encoder("byte_bpe_50k.json", end_id=50_256, specials_as_text=True)
    return chat.rotate_perspectives(
        read_table(spark, data_dir, "conversations"), encoder
    )


def dialogue_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and digest of each participant's view of each full conversation."""
    return chat.view_digests(rendered_dialogues(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and return each page's record type and payload digest."""
    path = new_scratch_path(spark, "crawl")
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    payload_exprs = (
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    records_df = warc.read_warc(spark, path).selectExpr(
        "page_id", "record_type", "record_id", "original_id", *payload_exprs
    )
    resolved_df = warc.resolve_revisits(
        stored(records_df), "payload_bytes", "payload_digest"
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the output of two tokenizers for each document and score the links by their corpus frequency."""
    aligner = alignment.load_aligner("byte_bpe_50k.json", "piece_bpe_32k.model")
    with workspace() as materialize:
        aligned_df = alignment.align(
            _read_documents(spark, data_dir), aligner, materialize
        )
        bitmaps_df = materialize(alignment.pair_bitmaps(aligned_df))
        scores_df = alignment.link_scores(
            bitmaps_df, alignment.pair_counts(bitmaps_df), materialize
        )
        summary_cols = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
        digest_expr = "if(groups = '', '', sha2(groups, 256)) AS groups_sha256"
        scored_df = (
            alignment.with_groups(aligned_df)
            .selectExpr("serial", *summary_cols, digest_expr)
            .join(scores_df, "serial", "left")
        )
        filled_df = scored_df.fillna(0, scores_df.columns)
        return stored(
            filled_df.select(
                *summary_cols, "n_best", "count_sum", "groups_sha256", "n_unshared"
            )
        )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the 16 principal components of the distinct embeddings, scaled to unit variance."""
    vectors_df = whitening.quantize(read_table(spark, data_dir, "embeddings"))
    model = whitening.fit_whitening(vectors_df)
    coordinates_df = whitening.whiten(vectors_df, model).selectExpr(
        "*", "posexplode(whitened) AS (place, coordinate)"
    )
    return coordinates_df.selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{model.centre.count}L AS n",
        "deviation",
        "coordinate AS whitened",
        f"double({literal(model.explained.tolist())}[place]) AS explained",
        f"{literal(model.identity_error)} AS identity_error",
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").where(f"NOT ({HOLDOUT_PREDICATE})")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "documents")


def _materialize_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(
        quality_rules.compute_quality_metrics(_read_documents(spark, data_dir))
    )
