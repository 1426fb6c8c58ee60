"""Reconstruct clean dialogues from threads with quoted replies.

Lines that begin with ``>`` are quotations, with one nesting level per marker. Quoted passages are
normalised, hashed and joined to the message they first appeared in, which identifies each reply's
parent. The replies are then ordered and their quotations stripped.

Only built-in functions are used. Windows and collected lists cover one page of turns, never a whole
conversation, so conversation length is unbounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.llm.corpus import text_or_empty
from epilake.llm.expressions import ASCII_WHITESPACE, bind, indices
from epilake.operators.skew import lookup_join
from epilake.session import materialize

_TURN_KEY = ["conv_id", "turn"]

_QUOTE_PREFIX_PATTERN = r"(?:[ \t]*+>)++"

# Matches quoted lines and any attribution line before them, such as "On Monday, Ada wrote:".
_QUOTATION_PATTERN = (
    r"(?md)^(?:.{0,200}(?:wrote|writes|said|schrieb|a écrit|escribió)[^\n:]{0,80}:\s*\n)?"
    rf"{_QUOTE_PREFIX_PATTERN}.*+\n?"
)


def link_replies(messages: DataFrame, page_turns: int = 1024) -> DataFrame:
    """Link each message (``conv_id``, ``turn``, ``role``, ``text``) to its parent and branch.

    - ``text`` is stripped of quotations and of leading and trailing whitespace.
    - ``quoted_turn`` is the earlier message in the conversation that it quotes, chosen by lowest
      quote depth, then most quoted text, then latest turn. A passage (a line, or a paragraph
      regardless of line wrapping) is attributed to the first message that contains it unquoted.
    - ``parent_turn`` is ``quoted_turn``, falling back to the previous turn.
    - ``branch`` is the first turn of the message's dialogue. The first reply to a message continues
      that message's dialogue, and each later reply starts a new one.

    Duplicate rows are dropped, and distinct messages with the same turn share its links. A message
    with a null conversation or turn has no links. Null text is treated as empty, and other columns
    are ignored.
    """
    rows = messages.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        "role",
        text_or_empty().alias("text"),
    )
    keyed = rows.dropna(subset=_TURN_KEY)
    turns = _with_previous_turn(keyed, page_turns).join(
        _find_quoted_turns(keyed), _TURN_KEY, "left"
    )
    turns = turns.withColumn("parent_turn", F.coalesce("quoted_turn", "previous"))
    links = _with_branches(materialize(turns, "turns"))
    clean_text = F.btrim(
        F.regexp_replace("text", _QUOTATION_PATTERN, ""), F.lit(ASCII_WHITESPACE)
    )
    return (
        rows.distinct()
        .join(links, _TURN_KEY, "left")
        .select(
            *_TURN_KEY,
            "role",
            clean_text.alias("text"),
            "quoted_turn",
            "parent_turn",
            "branch",
        )
    )


def format_dialogues(messages: DataFrame, page_turns: int = 1024) -> DataFrame:
    """Return one row per ``conv_id``, ``branch`` and ``page``, with messages in reply order.

    ``turns`` lists the turn numbers, and ``text`` prefixes each message with a role line such as
    ``<|user|>``, using ``unknown`` for a null role. ``answers_turn`` is the first message's parent,
    and ``n_linked`` counts the messages linked by a quotation. Messages with the same turn are
    ordered by role and text. A message with a null conversation or turn forms its own dialogue.
    See :func:`link_replies` for the linking rules.
    """
    role = F.coalesce("role", F.lit("unknown"))
    formatted = F.concat(F.lit("<|"), role, F.lit("|>\n"), "text").alias("shown")
    orphan_key = F.when(
        F.col("branch").isNull(), F.struct("turn", "role", "text")
    ).alias("alone")
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("turn", formatted, "parent_turn"))
    )
    return (
        link_replies(messages, page_turns)
        .groupBy(
            "conv_id", "branch", _page_number(page_turns).alias("page"), orphan_key
        )
        .agg(
            sorted_messages.alias("messages"), F.count("quoted_turn").alias("n_linked")
        )
        .select(
            "conv_id",
            "branch",
            "page",
            F.col("messages")[0]["parent_turn"].alias("answers_turn"),
            F.col("messages.turn").alias("turns"),
            "n_linked",
            F.array_join("messages.shown", "\n").alias("text"),
        )
    )


def _page_number(page_turns: int) -> Column:
    return F.floor(F.col("turn") / page_turns)


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Return the quote ``depth``, ``length`` and ``digest`` of every line and paragraph."""

    def parse_line(line: Column) -> Column:
        prefix = F.regexp_extract(line, f"^{_QUOTE_PREFIX_PATTERN}", 0)
        words = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " "))
        return F.struct(
            F.regexp_count(prefix, F.lit(">")).alias("depth"), words.alias("words")
        )

    lines = F.transform(F.split("text", "\n"), parse_line)
    passages = bind(
        lines, lambda parsed: F.concat(parsed, _group_into_paragraphs(parsed))
    )
    return (
        messages.select(*_TURN_KEY, F.inline(passages))
        .filter(F.col("words") != "")
        .select(
            *_TURN_KEY, "depth", F.length("words").alias("length"), F.xxhash64("words")
        )
        .toDF(*_TURN_KEY, "depth", "length", "digest")
    )


def _group_into_paragraphs(lines: Column) -> Column:
    """Merge consecutive lines of equal quote depth into paragraphs, splitting at blank lines."""

    def is_boundary(index: Column) -> Column:
        line = F.get(lines, index)
        prev = F.get(lines, index - 1)
        is_break = (
            (line["depth"] != prev["depth"])
            | (line["words"] == "")
            | (prev["words"] == "")
        )
        return F.coalesce(is_break, F.lit(True))

    def merge_lines(start: Column, stop: Column) -> Column:
        words = F.array_join(F.slice(lines, start + 1, stop - start)["words"], " ")
        return F.struct(lines[start]["depth"].alias("depth"), words.alias("words"))

    def build_paragraphs(bounds: Column) -> Column:
        paragraph_indices = indices(F.size(bounds) - 1)
        return F.transform(
            paragraph_indices, lambda i: merge_lines(bounds[i], bounds[i + 1])
        )

    return bind(F.filter(indices(F.size(lines) + 1), is_boundary), build_paragraphs)


def _find_quoted_turns(messages: DataFrame) -> DataFrame:
    candidates = messages.filter(F.col("text").contains(">"))
    quotes = materialize(
        _extract_passages(candidates).filter(F.col("depth") > 0).distinct(), "quotes"
    )
    unquoted = _extract_passages(messages).filter(F.col("depth") == 0)
    originals = unquoted.groupBy("conv_id", "digest").agg(
        F.min("turn").alias("original")
    )
    best_match = F.max(F.struct(-F.col("depth"), "quoted", "original"))
    return (
        lookup_join(quotes, originals, ["conv_id", "digest"], ["turn"], "inner")
        .filter(F.col("original") < F.col("turn"))
        .groupBy(*_TURN_KEY, "depth", "original")
        .agg(F.sum("length").alias("quoted"))
        .groupBy(*_TURN_KEY)
        .agg(best_match["original"].alias("quoted_turn"))
    )


def _with_previous_turn(messages: DataFrame, page_turns: int) -> DataFrame:
    """Return each distinct turn with its ``page`` and ``previous`` turn."""
    turns = messages.select(
        *_TURN_KEY, _page_number(page_turns).alias("page")
    ).distinct()
    by_page = Window.partitionBy("conv_id").orderBy("page")
    pages = turns.groupBy("conv_id", "page").agg(F.max("turn").alias("last"))
    pages = pages.select(
        "conv_id", "page", F.lag("last").over(by_page).alias("before_page")
    )
    previous = F.coalesce(F.lag("turn").over(_page_window()), "before_page").alias(
        "previous"
    )
    return turns.join(pages, ["conv_id", "page"]).select(*_TURN_KEY, "page", previous)


def _page_window() -> Window:
    return Window.partitionBy("conv_id", "page").orderBy("turn")


def _with_branches(turns: DataFrame) -> DataFrame:
    """Add ``branch``, grouping consecutive replies into runs so only runs need iterative joins."""
    turn = F.col("turn")
    parent = F.col("parent_turn")
    parent_key = ["conv_id", "parent_turn"]
    continues_run = F.coalesce(
        parent == F.lag("turn").over(_page_window()), F.lit(False)
    )
    turns = turns.withColumn("opens_run", ~continues_run)
    turns = turns.withColumn(
        "run", F.max(F.when(F.col("opens_run"), turn)).over(_page_window())
    )
    turns = materialize(turns, "runs")

    replies = turns.filter(parent.isNotNull())
    first_replies = replies.groupBy(*parent_key).agg(F.min("turn").alias("run"))
    parents = turns.select(
        "conv_id", turn.alias("parent_turn"), F.col("run").alias("branch")
    )
    run_links = first_replies.join(parents, parent_key).join(
        turns.filter("opens_run").select("conv_id", "run"),
        ["conv_id", "run"],
        "left_semi",
    )
    roots = _resolve_roots(run_links.select("conv_id", "run", "branch"))
    with_roots = turns.join(roots, ["conv_id", "run"], "left")
    return with_roots.withColumn("branch", F.coalesce("branch", "run"))


def _resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``run`` to its root by pointer jumping, doubling the distance per iteration.

    All runs of a long dialogue converge on the same root, so that key needs a skew-aware join.
    """
    while True:
        pointers = materialize(pointers, "branches")
        next_hops = pointers.select("conv_id", "run", "branch").toDF(
            "conv_id", "branch", "further"
        )
        joined = lookup_join(pointers, next_hops, ["conv_id", "branch"], ["run"])
        if joined.filter(F.col("further").isNotNull()).isEmpty():
            return pointers
        pointers = joined.select(
            "conv_id", "run", F.coalesce("further", "branch").alias("branch")
        )
