import hashlib
from collections import Counter, defaultdict

import pytest

from sunwake.llm.decontamination import (
    extract_benchmark_phrases,
    build_index,
    detect_contamination,
    drop_contaminated,
    search,
)
from sunwake.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    BENCHMARK_ITEMS,
    DOCS_WITH_INVALID_IDS,
    apply_random_edits,
    frame,
    split_normalized_words,
    generate_text,
    read_pairs,
    windows,
)
from tests.support import assert_same_rows


def brute_force(docs, items, window: int = 13) -> list[tuple]:
    item_ids_by_phrase = defaultdict(set)
    for item_id, text in items:
        for phrase in windows(
            split_normalized_words(text), min(window, len(split_normalized_words(text)))
        ):
            item_ids_by_phrase[phrase].add(str(item_id))
    results = []
    sizes = {len(phrase) for phrase in item_ids_by_phrase}
    for doc_id, text in docs:
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, phrase in enumerate(windows(words, size)):
                if phrase in item_ids_by_phrase:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_phrase[phrase]
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def brute_force_near(docs, items, window: int, slop: int) -> list[tuple]:
    """Return each document's ID, the number of words and items matched within the slop, and its suspect flag."""
    word_counts = Counter(
        word for _, text in docs for word in split_normalized_words(text)
    )
    phrases_by_rarest_word = defaultdict(list)
    for item_id, text in items:
        for phrase in windows(
            split_normalized_words(text), min(window, len(split_normalized_words(text)))
        ):
            _, anchor_offset = min(
                (word_counts[word], offset) for offset, word in enumerate(phrase)
            )
            phrases_by_rarest_word[phrase[anchor_offset]].append(
                (item_id, phrase, anchor_offset)
            )
    results = []
    for doc_id, text in docs:
        words, hit_positions, matched_ids = (
            dict(enumerate(split_normalized_words(text))),
            set(),
            set(),
        )
        for position, anchor_word in words.items():
            for item_id, phrase, anchor_offset in phrases_by_rarest_word[anchor_word]:
                positions_per_word = [
                    [
                        pos
                        for pos in range(expected_pos - slop, expected_pos + slop + 1)
                        if words.get(pos) == word
                    ]
                    for expected_pos, word in enumerate(
                        phrase, position - anchor_offset
                    )
                ]
                if all(positions_per_word):
                    exact_positions = [
                        expected_pos
                        for expected_pos, positions in enumerate(
                            positions_per_word, position - anchor_offset
                        )
                        if expected_pos in positions
                    ]
                    match_positions = (
                        exact_positions
                        if len(exact_positions) == len(phrase)
                        else sum(positions_per_word, [])
                    )
                    hit_positions.update(
                        range(min(match_positions), max(match_positions) + 1)
                    )
                    matched_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(hit_positions),
                len(matched_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def count_shuffled_rows(spark, action) -> int:
    """Run `action` and return the number of shuffle records its jobs write."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def get_shuffle_records_by_stage() -> dict[int, int]:
        context.listenerBus().waitUntilEmpty()
        empty_list = jvm.java.util.ArrayList()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(empty_list, False, False, no_quantiles, empty_list)
            .take(200)
        )
        return {
            s.stageId(): s.shuffleWriteRecords()
            for s in jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
        }

    last_stage_id = max(get_shuffle_records_by_stage(), default=-1)
    action()
    return sum(
        row_count
        for stage_id, row_count in get_shuffle_records_by_stage().items()
        if stage_id > last_stage_id
    )


def make_benchmark_df(spark, items):
    return frame(spark, items).withColumnRenamed("doc_id", "item_id")


def test_overlap_matches_brute_force(spark, corpus):
    rows = benchmark_overlap(spark, corpus).collect()
    docs = read_pairs(corpus)
    items = read_pairs(corpus, "benchmark")
    assert_same_rows([row[:6] for row in rows], brute_force(docs, items))
    assert_same_rows(
        [(row.doc_id, *row[6:]) for row in rows], brute_force_near(docs, items, 13, 2)
    )


@pytest.mark.parametrize("window, slop", [(13, 2), (4, 1)])
def test_proximity_hits_on_edited_items_match_brute_force(spark, window, slop):
    items = [(item_id, generate_text(item_id, 25)) for item_id in range(6)] + [
        (6, "ka lo"),
        (7, "zu"),
    ]
    docs = [
        (
            seed,
            f"{generate_text(-seed, 30)} {apply_random_edits(items[seed % 6][1], seed, seed % 7)}",
        )
        for seed in range(7, 200)
    ]
    rows = detect_contamination(
        frame(spark, docs), make_benchmark_df(spark, items), window, slop
    ).collect()
    near_matches = [
        (row.doc_id, row.n_near, len(row.near_item_ids), row.suspect) for row in rows
    ]
    assert_same_rows(near_matches, brute_force_near(docs, items, window, slop))
    assert_same_rows(
        [(row.doc_id, row.n_hit) for row in rows],
        [row[:3:2] for row in brute_force(docs, items, window)],
    )
    assert any(row.n_near > row.n_hit for row in rows)


def test_prompt_shared_by_many_items_is_matched_once(spark):
    prompt = generate_text(1, 20)
    docs = frame(spark, [(doc_id, f"{prompt} word{doc_id}") for doc_id in range(1_000)])

    def measure_shuffle(item_count: int) -> int:
        items = make_benchmark_df(
            spark, [(item_id, prompt) for item_id in range(item_count)]
        )
        return count_shuffled_rows(
            spark, lambda: drop_contaminated(docs, items).collect()
        )

    item_windows = 500 * 8
    assert 1_000 < measure_shuffle(500) < measure_shuffle(1) + 3 * item_windows


def test_window_size_and_contamination_threshold_boundaries(spark):
    item = " ".join(f"w{i}" for i in range(13))
    docs = [
        (1, f"{item} {generate_text(1, 247)}"),
        (2, f"{item} {generate_text(1, 248)}"),
        (3, item.rpartition(" ")[0]),
        (4, "ha " * 20),
        (5, "É Été"),
        (6, "É été"),
    ]
    items = [(7, item), (None, "HA " * 15), (8, "É ÉTé")]
    result_df = detect_contamination(
        frame(spark, docs), make_benchmark_df(spark, items)
    ).drop("text_key")
    assert sorted(row[:5] for row in result_df.collect()) == [
        (1, 260, 13, ["7"], True),
        (2, 261, 13, ["7"], False),
        (3, 12, 0, [], False),
        (4, 20, 20, [], True),
        (5, 2, 2, ["8"], True),
        (6, 2, 0, [], False),
    ]


def test_proximity_search_matches_words_within_slop(spark):
    texts = [
        "x red fox runs far",
        "red fox now runs far",
        "fox red runs far",
        "red fox a b c runs far",
        "runs far fox",
    ]
    index = build_index(frame(spark, list(enumerate(texts))))
    matches = search(
        index,
        extract_benchmark_phrases(make_benchmark_df(spark, [(1, "red fox runs far")])),
        slop=2,
    )
    expected = [(0, 1, 4, True), (1, 0, 4, False), (2, 0, 3, False)]
    assert_same_rows(matches.select("doc_id", "first", "last", "exact"), expected)


def test_only_contaminated_rows_are_dropped(spark):
    docs = frame(spark, DOCS_WITH_INVALID_IDS)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    expected = [
        doc
        for doc, result in zip(
            DOCS_WITH_INVALID_IDS, brute_force(DOCS_WITH_INVALID_IDS, BENCHMARK_ITEMS)
        )
        if not result[-1]
    ]
    assert (
        clean_df.columns == docs.columns
        and len(expected) == len(DOCS_WITH_INVALID_IDS) - 2
    )
    assert_same_rows(clean_df.select("doc_id", "text"), expected)
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == len(
        DOCS_WITH_INVALID_IDS
    )
