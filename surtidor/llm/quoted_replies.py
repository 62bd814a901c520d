"""Rebuild conversations from messages that quote what they answer.

Every line's leading ``>`` marks give its quote level. Lines of one level up to
a blank line form a passage. Passages are hashed without regard to line breaks
and spacing. A quoted passage is joined to the message that wrote it while quoting
what is quoted one level deeper, which tells equal answers in different
conversations apart; without such a message, to the first one that wrote it. The
nearest quote level found names the message answered. Following these links gives
each message its conversation and depth. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surtidor.llm.tables import stored, whole_text

_MARKS = r"^(?:[ \t]*>)+"


def passages(text: Column | str) -> Column:
    """Passages of a message in order: array of (level, words, lines); level 0 is the message's own."""
    text = F.col(text) if isinstance(text, str) else text
    return F.transform(
        F.split(text, "\r\n|\n|\r"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("level"),
            F.btrim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")).alias("words"),
            F.regexp_replace(line, _MARKS, "").alias("line"),
        ),
    )


def _grouped(lines: DataFrame) -> DataFrame:
    """Join the lines of each passage: adds ``parts``, an array of (level, words)."""
    breaks = lambda i: (i == 1) | (F.element_at("lines", i)["level"] != F.element_at("lines", F.greatest(i - 1, F.lit(1)))["level"]) | (F.element_at("lines", i)["words"] == "")
    starts = lines.withColumn("starts", F.filter(F.sequence(F.lit(1), F.size("lines")), breaks))

    def part(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("lines") + 1)
        words = F.btrim(F.array_join(F.transform(F.slice("lines", start, end - start), lambda line: line["words"]), " "))
        return F.struct(F.element_at("lines", start)["level"].alias("level"), words.alias("words"))

    return starts.withColumn("parts", F.filter(F.transform("starts", part), lambda p: p["words"] != "")).drop("starts")


def _said(read: DataFrame) -> DataFrame:
    """Two rows per passage of a message: with the first passage one level deeper (``within``, '' for none), and alone."""
    levels = F.array_distinct(F.transform("parts", lambda p: p["level"]))
    firsts = F.map_from_arrays(levels, F.transform(levels, lambda level: F.get(F.filter("parts", lambda p: p["level"] == level), F.lit(0))["passage"]))
    each = read.select("id", "parts", firsts.alias("firsts")).select("id", "firsts", F.explode("parts").alias("p"))
    deeper = F.coalesce(F.try_element_at("firsts", F.col("p")["level"] + 1), F.lit(""))
    ways = F.array(F.struct(F.lit(True).alias("paired"), deeper.alias("within")), F.struct(F.lit(False).alias("paired"), F.lit("").alias("within")))
    return each.select("id", "p.*", F.explode(ways).alias("way")).select("id", "level", "passage", "way.*")


def reply_threads(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Every message in its conversation: conversation_id, depth, id, parent_id, text without quotes.

    Later messages have larger ids. A message that quotes nothing known opens a
    conversation named by its id. A passage written by several messages that
    quote the same counts as the first one's, so replies to identical openings
    share a conversation.
    Null and empty texts open conversations of their own; rows without an id are
    left out, and rows that repeat an id count as one message with the greatest text.
    The result is sorted by conversation, depth and id.
    """
    once = messages.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(whole_text(text_col)).alias("text"))
    read = _grouped(once.select("id", passages("text").alias("lines")))
    own = F.btrim(F.array_join(F.transform(F.filter("lines", lambda line: line["level"] == 0), lambda line: line["line"]), "\n"), F.lit(" \t\r\n"))
    hashed = F.transform("parts", lambda p: F.struct(p["level"].alias("level"), F.sha2(p["words"], 256).alias("passage")))
    read = stored(read.select("id", own.alias("text"), hashed.alias("parts")), "messages")

    said, key = _said(read), ["passage", "paired", "within"]
    first = stored(said.filter("level = 0").groupBy(*key).agg(F.min("id").alias("writer")), "writers")
    quoted = said.filter("level > 0").join(first, key).filter("writer < id")
    votes = quoted.groupBy("id", "level", "paired", "writer").agg(F.count("*").alias("n"))
    # The nearest level wins, then writers that quote the same, then the message with most of the quoted passages, then the latest.
    parents = votes.groupBy("id").agg(F.max(F.struct(-F.col("level"), "paired", "n", "writer"))["writer"].alias("parent_id"))
    linked = read.select("id").join(parents, "id", "left")
    answers = F.col("parent_id").isNotNull()
    now = stored(linked.select("id", F.coalesce("parent_id", "id").alias("top"), answers.cast("int").alias("depth"), "parent_id", answers.alias("open")), "links")
    done, rising = now.filter("not open"), now.filter("open")
    while not rising.isEmpty():
        # Each round doubles the number of steps looked up, for messages that have not reached their first one.
        above = done.unionByName(rising).select(F.col("id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"), F.col("open").alias("further"))
        after = stored(rising.join(above, "top").select("id", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "parent_id", F.col("further").alias("open")), "links")
        done, rising = done.unionByName(after.filter("not open")), after.filter("open")
    return done.join(read.select("id", "text"), "id").select(F.col("top").alias("conversation_id"), "depth", "id", "parent_id", "text").orderBy("conversation_id", "depth", "id")
