"""Chat training examples from every participant's point of view.

For each participant of a conversation the dialogue is rendered once with that speaker
as the assistant and all others as users with names, so a model learns every part.
The loss mask marks the turns that the assistant of that rendering speaks.  Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"


def _escaped(text: F.Column) -> F.Column:
    """Markers written out in a text must not read as markers."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<​|$1|>")


def rotate_perspectives(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                        role_column: str = "role", text_column: str = "text", part_turns: int | None = None) -> DataFrame:
    """(id, speaker, part, n_turns, messages, masks, prompt) for every conversation and participant.

    messages holds (role, name, text) in turn order; masks is 1 where speaker talks and 0
    elsewhere; prompt is the written form.  System turns keep their role in every rendering
    and are no participant.  Turns without a role belong to the participant "unknown".
    Turns with the same number are ordered by role and text; repeated rows count once.
    Null texts are empty messages.  Rows without a conversation id or turn number are left out,
    since they have no place.

    Every participant gets the whole dialogue, as part 0.  With part_turns it comes in parts of
    that many turn numbers, for dialogues too long for one row: also those in which the speaker is
    silent.  A part's messages then open with the system turns of all earlier parts; n_turns
    counts only its own turns, which come last, so these in order of part are the whole rendering.
    """
    def part(turn: F.Column) -> F.Column:
        return F.floor(turn / part_turns) if part_turns else F.lit(0).cast("long")

    rows = turns.select(
        F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("unknown")).alias("name"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    ).where("id is not null and turn is not null").distinct().withColumn("part", part(F.col("turn")))
    parts = rows.groupBy("id", "part").agg(
        F.array_sort(F.collect_list(F.struct("turn", "name", "text"))).alias("said"))
    shared = rows.groupBy("id").agg(
        F.array_sort(F.collect_set(F.when(F.col("name") != SYSTEM, F.col("name")))).alias("speakers"),
        F.array_sort(F.collect_list(F.when(F.col("name") == SYSTEM, F.struct("turn", "name", "text")))).alias("instructions"))
    earlier = F.filter("instructions", lambda t: part(t["turn"]) < F.col("part"))

    def message(t: F.Column) -> F.Column:
        role = F.when(t["name"] == SYSTEM, SYSTEM).when(t["name"] == F.col("speaker"), "assistant").otherwise("user")
        return F.struct(role.alias("role"), F.when(role == "user", t["name"]).alias("name"), t["text"].alias("text"))

    def written(m: F.Column) -> F.Column:
        name = F.when(m["name"].isNull(), "").otherwise(F.concat(F.lit(" name="), F.regexp_replace(m["name"], r"[\s<>|]", "_")))
        return F.concat(F.lit("<|im_start|>"), m["role"], name, F.lit("\n"), _escaped(m["text"]), F.lit("<|im_end|>\n"))

    return (
        parts.join(shared, "id")
        .select("id", "part", F.size("said").alias("n_turns"), F.concat(earlier, "said").alias("said"), F.explode("speakers").alias("speaker"))
        .withColumn("messages", F.transform("said", message))
        .select(
            F.col("id").alias(id_column), "speaker", "part", "n_turns", "messages",
            F.transform("messages", lambda m: (m["role"] == "assistant").cast("int")).alias("masks"),
            F.array_join(F.transform("messages", written), "").alias("prompt")))
