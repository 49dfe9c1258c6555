"""Write conversations as training text with marked turns, placeholders for media and a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that steer the format. In a text, a backslash after their first character makes them plain text.
CONTROL = r"/?s>|/?INST\]|(?:image|audio|document)>"
#: Tokens that one unit of a medium expands to: a pixel of an image, a second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 600.0}
PARTS = "array<struct<kind:string,text:string,ref:string,units:double>>"


def escaped(text: Column) -> Column:
    """``text`` with a backslash put into each control string; also into strings that already hold some."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL})", "$1$2")


def text_part(text: Column) -> Column:
    """The parts of a message that is only text."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")))


def flattened(parts: Column) -> Column:
    """Visit the parts in order: text is escaped, a medium becomes its placeholder, unknown kinds count as text.

    Neighbouring texts are joined before they are escaped, as a control string may begin in one and end in the next.
    """
    def visit(seen: Column, part: Column) -> Column:
        medium = F.coalesce(part["kind"].isin(*TOKENS_PER_UNIT), F.lit(False))
        closed = F.concat(seen["done"], escaped(seen["text"]), F.lit("<"), part["kind"], F.lit(">"))
        return F.struct(F.when(medium, closed).otherwise(seen["done"]).alias("done"),
                        F.when(medium, F.lit("")).otherwise(F.concat(seen["text"], F.coalesce(part["text"], F.lit("")))).alias("text"))

    return F.aggregate(F.coalesce(parts, F.array().cast(PARTS)), F.struct(F.lit("").alias("done"), F.lit("").alias("text")), visit,
                       lambda seen: F.concat(seen["done"], escaped(seen["text"])))


def attachments(parts: Column) -> Column:
    """The media of a message in the order of their placeholders: kind, reference and number of tokens."""
    media = F.filter(F.coalesce(parts, F.array().cast(PARTS)), lambda p: p["kind"].isin(*TOKENS_PER_UNIT))
    rate = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    return F.transform(media, lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"),
        F.greatest(F.lit(1), F.ceil(F.coalesce(p["units"], F.lit(0.0)) * rate[p["kind"]])).cast("long").alias("tokens")))


def format_chats(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts") -> DataFrame:
    """One row per conversation: its training text, loss mask and attachments.

    ``parts`` holds typed content parts (``PARTS``); ``text_part`` makes them from plain text. An assistant
    message is written as ``<s>content</s>``, any other as ``[INST]role``, a line break, the content and
    ``[/INST]``. ``loss`` lists ``(start, length)`` of each assistant content in code points of ``formatted``.

    Messages go by turn (null first), those of one turn by role and content; repeated rows stay. Null
    contents and roles count as empty. A null id is a conversation of its own. A conversation is one
    value by definition, so it must fit a task; no other rows meet there.
    """
    rows = messages.select(messages[conv_id].alias("conv_id"), F.struct(
        messages[turn].alias("turn"), F.coalesce(messages[role], F.lit("")).alias("role"),
        flattened(messages[parts]).alias("content"), attachments(messages[parts]).alias("media")).alias("m"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("m")).alias("turns"))

    def written(m: Column) -> Column:
        return F.when(m["role"] == "assistant", F.concat(F.lit("<s>"), m["content"], F.lit("</s>"))).otherwise(
            F.concat(F.lit("[INST]"), F.url_encode(m["role"]), F.lit("\n"), m["content"], F.lit("[/INST]")))

    pieces = chats.withColumn("pieces", F.transform("turns", written))
    spans = F.expr("""aggregate(arrays_zip(turns, pieces), named_struct('at', 1, 'spans', cast(array() as array<struct<start:int,length:int>>)),
        (a, p) -> named_struct('at', a.at + char_length(p.pieces), 'spans', if(p.turns.role = 'assistant',
            array_append(a.spans, named_struct('start', a.at + 3, 'length', char_length(p.turns.content))), a.spans)), a -> a.spans)""")
    return pieces.select("conv_id", F.array_join("pieces", "").alias("formatted"), spans.alias("loss"),
                         F.flatten(F.transform("turns", lambda m: m["media"])).alias("attachments"))


def read_back(formatted: Column) -> Column:
    """The messages of a formatted conversation as an array of (role, text), with plain text unescaped."""
    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(7), F.char_length(piece) - 13)
        role = F.substring_index(body, "\n", 1)
        answer = F.substring(piece, F.lit(4), F.char_length(piece) - 7)
        return F.when(F.startswith(piece, F.lit("<s>")), F.struct(F.lit("assistant").alias("role"), unescaped(answer).alias("text"))).otherwise(
            F.struct(F.url_decode(role).alias("role"), unescaped(F.substring(body, F.char_length(role) + 2, F.char_length(body))).alias("text")))

    pieces = F.filter(F.split(formatted, r"(?<=</s>|\[/INST\])"), lambda p: p != "")
    return F.transform(pieces, turn)


def masked_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"], s["length"]))), "")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format plain-text messages ``(conv_id, turn, role, text)`` and describe what the result reads back as.

    Per conversation: the number of turns and a digest of them, length and digest of the text under the
    loss mask, and the length of the training text.
    """
    chats = format_chats(messages.withColumn("parts", text_part(F.col("text"))))
    read = chats.select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
