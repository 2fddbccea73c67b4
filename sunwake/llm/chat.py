"""Build training examples from multi-party dialogues, one view per participant.

In a participant's view, their own turns take the assistant role and contribute to the loss. Other speakers become named
users, and system turns are unchanged. Each turn is tokenized once, before the views are built. To handle skew, views
are split into parts of bounded size and each task renders a part for only a few participants, so neither a dialogue
with a third of all turns nor one with thousands of speakers ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunwake.functions.sql import MAX_BIGINT, literal, named, quoted
from sunwake.llm.corpus import materialize_lookup, materialize_with_metrics, stored
from sunwake.llm.kernels.dialogue import (
    RENDERED_SCHEMA,
    Renderer,
    ChatTemplate,
    digested,
)
from sunwake.llm.kernels.encoder import Encoder
from sunwake.operators.joins import join_lookup
from sunwake.operators.series import Series, following, sum_before
from sunwake.session import get_task_count

CHATML = ChatTemplate()
MAX_PART_CHARS = 1 << 18
UNKNOWN_SPEAKER = "?"

_CHARS_PER_TURN = 128
_PARTICIPANTS_PER_LANE = 8
_ID_BYTES = 4
_LANE_KEY = ["conversation", "part", "lane"]


def rotate_perspectives(
    turns: DataFrame,
    encoder: Encoder,
    speaker_column: str = "role",
    template: ChatTemplate = CHATML,
    system_speakers: Sequence[str] = ("system",),
    part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Render each participant's view of each conversation from rows of ``conv_id``, ``turn``, ``text`` and a speaker.

    Output rows have ``conv_id``, ``participant``, ``n_turns``, the rendered ``text``, ``loss_spans`` in code points,
    token ``ids`` as little-endian uint32, and a ``loss_mask`` with one byte per token. The loss covers each of the
    participant's own turns from the start of its text. A view ends with the encoder's end id, which is masked out.

    A view longer than about ``part_chars`` characters is split into several rows at turn boundaries. Each row has its
    ``char_start`` and ``token_start`` offsets, and concatenating the rows in that order reproduces the full view exactly.

    Speakers are compared by exact value, including null. In display names, whitespace, ``%`` and ``?`` are
    percent-encoded, and null becomes `UNKNOWN_SPEAKER`. A template marker that appears literally in a text or name is
    escaped with a backslash after its first character and is never encoded as the marker's id.

    Identical rows are deduplicated. Distinct rows with the same turn number are all kept and ordered by hash, and rows
    with a null turn number sort last. Null text is treated as empty, long text is never truncated, and null ids form
    one conversation. A conversation with only system turns produces no view. Other columns are ignored.
    """
    if min(len(template.opening), len(template.closing)) < 2:
        raise ValueError("a marker needs at least two characters")
    renderer = Renderer.of(encoder, template)
    tokenized_df = _tokenize_turns(
        _assign_parts(turns, speaker_column, part_chars), renderer, system_speakers
    )
    participants = (
        tokenized_df.where("NOT is_system").select("conversation", "speaker").distinct()
    )
    lane_counts_df = participants.groupBy("conversation").agg(
        *named(lanes=f"ceil(count(*) / {_PARTICIPANTS_PER_LANE})")
    )
    multi_lane_df = materialize_lookup(lane_counts_df.where("lanes > 1"))

    views = _compute_view_offsets(tokenized_df, participants, renderer).join(
        multi_lane_df, "conversation", "left"
    )
    views = views.selectExpr("*", "pmod(xxhash64(speaker), nvl(lanes, 1)) AS lane")
    explode_lanes_expr = "explode(sequence(0, nvl(lanes, 1) - 1)) AS lane"
    replicated_df = tokenized_df.join(multi_lane_df, "conversation", "left").selectExpr(
        "*", explode_lanes_expr
    )
    turn_aggs = named(
        turns="sort_array(collect_list(struct(place, speaker, header, body, header_ids, body_ids)))"
    )
    # The input sizes do not reflect the join's fan-out, so set the partition count explicitly.
    replicated_df, views = (
        df.repartition(get_task_count(turns.sparkSession), *_LANE_KEY)
        for df in (replicated_df, views)
    )
    joined_df = replicated_df.groupBy(_LANE_KEY).agg(*turn_aggs).join(views, _LANE_KEY)
    key_exprs = (
        "conversation.conv_id",
        "speaker.name AS participant",
        "char_start",
        "token_start",
    )
    is_own_turn_expr = "transform(turns, said -> said.speaker = speaker) AS own"
    schema = f"{joined_df.selectExpr(*key_exprs).schema.toDDL()}, {RENDERED_SCHEMA}"
    return joined_df.selectExpr(
        *key_exprs, "turns", "size", is_own_turn_expr, "is_last"
    ).mapInArrow(renderer.rendered, schema)


def view_digests(views: DataFrame) -> DataFrame:
    """Return one row per view with its counts and a ``digest`` of its ids and mask, regardless of how it was split."""
    passthrough_exprs = ("conv_id", "participant", "n_turns", "length(text) AS n_chars")
    schema = f"{views.selectExpr(*passthrough_exprs).schema.toDDL()}, n_tokens long, n_loss_tokens long, digest long"
    parts_df = views.selectExpr(
        *passthrough_exprs, "token_start", "ids", "loss_mask"
    ).mapInArrow(digested, schema)
    count_exprs = {
        name: f"sum({name})"
        for name in ("n_turns", "n_chars", "n_tokens", "n_loss_tokens")
    }
    digest_expr = "lower(lpad(hex(bit_xor(digest)), 16, '0'))"
    return parts_df.groupBy("conv_id", "participant").agg(
        *named(**count_exprs, digest=digest_expr)
    )


def _assign_parts(turns: DataFrame, speaker_column: str, part_chars: int) -> DataFrame:
    """Deduplicate turns and assign each its offset in the conversation (``place``) and its ``part``.

    Keys are wrapped in structs to make joins null-safe.
    """
    normalized_df = turns.selectExpr(
        "struct(conv_id) AS conversation",
        f"coalesce(bigint(turn), {MAX_BIGINT}) AS turn",
        f"struct(string({quoted(speaker_column)}) AS name) AS speaker",
        "coalesce(string(text), '') AS text",
    )
    keyed_df = normalized_df.selectExpr(
        "*", "xxhash64(speaker.name IS NULL, speaker, text) AS tie"
    )
    series = Series.measure(keyed_df, ["conversation"], ["turn", "tie"])
    offsets_df = series.scan(
        keyed_df.distinct(), place=sum_before(f"length(text) + {_CHARS_PER_TURN}")
    )
    return offsets_df.selectExpr(
        "conversation", f"place DIV {part_chars} AS part", "place", "speaker", "text"
    )


def _tokenize_turns(
    turns: DataFrame, renderer: Renderer, system_speakers: Sequence[str]
) -> DataFrame:
    """Tokenize each turn as it appears to the other participants, and materialize it with character and token counts."""
    template = renderer.template
    name_expr = "speaker.name"
    for character in f"%{UNKNOWN_SPEAKER} \t\r\n":
        name_expr = (
            f"replace({name_expr}, {literal(character)}, '%{ord(character):02X}')"
        )
    display_name = _escape_markers(
        f"coalesce({name_expr}, {literal(UNKNOWN_SPEAKER)})", template
    )
    is_system = f"array_contains(cast({literal(list(system_speakers))} AS array<string>), speaker.name) IS TRUE"
    role = f"if({is_system}, {literal(template.system)}, replace({literal(template.user)}, '%s', {display_name}))"
    text = _escape_markers("text", template)
    escaped_df = turns.selectExpr(
        "* EXCEPT (text)",
        f"{is_system} AS is_system",
        f"{role} AS role",
        f"{text} AS text",
    )
    added_schema = "body string, body_ids binary, header string, header_ids binary"
    tokenized_df = escaped_df.mapInArrow(
        renderer.tokenized,
        f"{escaped_df.drop('role', 'text').schema.toDDL()}, {added_schema}",
    )
    size_exprs = {
        f"{column}_chars": f"length({column})" for column in ("header", "body")
    }
    size_exprs |= {
        f"{column}_tokens": f"length({column}_ids) DIV {_ID_BYTES}"
        for column in ("header", "body")
    }
    return stored(tokenized_df.select("*", *named(**size_exprs)))


def _escape_markers(text_expr: str, template: ChatTemplate) -> str:
    """Return a SQL expression that inserts a backslash after the first character of each template marker.

    Markers that are already escaped get one more backslash, so distinct texts stay distinct.
    """
    patterns = (
        rf"\Q{marker[0]}\E(?=\\*\Q{marker[1:]}\E)"
        for marker in (template.opening, template.closing)
    )
    replacement = literal(r"$0\\")
    return f"regexp_replace({text_expr}, {literal('|'.join(patterns))}, {replacement})"


def _compute_view_offsets(
    turns: DataFrame, participants: DataFrame, renderer: Renderer
) -> DataFrame:
    """Compute each part's character and token offsets in each participant's view, using only the turn sizes."""
    part_size_aggs = named(
        size="sum(header_chars + body_chars)", tokens="sum(header_tokens + body_tokens)"
    )
    header_delta_aggs = named(
        own_chars=f"sum({len(renderer.own_header)} - header_chars)",
        own_tokens=f"sum({len(renderer.own_header_ids) // _ID_BYTES} - header_tokens)",
    )
    view_key = ["conversation", "part", "speaker"]
    part_sizes_df = join_lookup(
        turns.groupBy("conversation", "part").agg(*part_size_aggs),
        participants,
        ["conversation"],
        "inner",
    )
    views, metrics = materialize_with_metrics(
        part_sizes_df.join(
            turns.groupBy(view_key).agg(*header_delta_aggs), view_key, "left"
        ),
        rows="count(*)",
    )
    offsets_df = Series.measure(
        views, ["conversation", "speaker"], ["part"], row_count=metrics["rows"]
    ).scan(
        views,
        char_start=sum_before("size + nvl(own_chars, 0)"),
        token_start=sum_before("tokens + nvl(own_tokens, 0)"),
        next_part=following("part"),
    )
    return offsets_df.selectExpr(
        *view_key, "size", "char_start", "token_start", "next_part IS NULL AS is_last"
    )
