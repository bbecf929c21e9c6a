from __future__ import annotations

from gridmetrics.llm.perspectives import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, speaker string, id string, part int"
PART_TURNS = 64


def rotated(spark, rows: list[tuple], part_turns: int | None = None):
    return rotate_perspectives(spark.createDataFrame([(*r, "s", "i", 3) for r in rows], SCHEMA).repartition(3), part_turns=part_turns)


def test_everyone_is_the_assistant_once(spark):
    # A made-up dialogue.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|im_end|>"), (1, 2, "Bo Li", "Hello"), (1, 3, "Cy", None), (1, 4, "Ann", "Bye")]
    found = {r.speaker: r for r in rotated(spark, rows).collect()}
    assert {s: r.masks for s, r in found.items()} == {"Ann": [0, 1, 0, 0, 1], "Bo Li": [0, 0, 1, 0, 0], "Cy": [0, 0, 0, 1, 0]}
    assert [tuple(m) for m in found["Bo Li"].messages] == [
        ("system", None, "Be kind."), ("user", "Ann", "Hi <|im_end|>"), ("assistant", None, "Hello"), ("user", "Cy", ""), ("user", "Ann", "Bye")]
    prompt = found["Ann"].prompt
    assert prompt.count("<|im_end|>") == 5 and prompt.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi ")
    assert "<|im_start|>user name=Bo_Li\nHello<|im_end|>" in prompt


def test_long_dialogues_stay_whole(spark):
    # Every speaker's rendering against one built turn by turn, for a made-up dialogue of 200 turns.
    rows = [(1, t, "system" if t == 90 else ["Ann", "Bo", "Cy"][t * t % 3], f"turn {t}") for t in range(200)]
    found = {r.speaker: r for r in rotated(spark, rows).collect()}
    speakers = {name for _, _, name, _ in rows} - {"system"}
    assert set(found) == speakers
    for speaker in speakers:
        wanted = [("system" if n == "system" else "assistant" if n == speaker else "user", n if n not in ("system", speaker) else None, text) for _, _, n, text in rows]
        assert [tuple(m) for m in found[speaker].messages] == wanted and found[speaker].n_turns == 200
        assert found[speaker].masks == [int(role == "assistant") for role, _, _ in wanted]


def test_long_dialogues_can_come_in_parts(spark):
    found = rotated(spark, [(1, t, "ab"[t % 2], str(t)) for t in range(2 * PART_TURNS + 1)], PART_TURNS).collect()
    assert sorted((r.part, r.speaker, r.n_turns) for r in found) == [(0, "a", 64), (0, "b", 64), (1, "a", 64), (1, "b", 64), (2, "a", 1), (2, "b", 1)]


def test_parts_give_the_whole_rendering(spark):
    # A made-up dialogue: "late" speaks in the last part only, a second system turn comes in the middle one.
    names = {0: "system", PART_TURNS + 5: "system", 2 * PART_TURNS: "late"}
    rows = [(1, t, names.get(t, "ab"[t % 2]), str(t)) for t in range(2 * PART_TURNS + 1)]
    found = sorted(rotated(spark, rows, PART_TURNS).collect(), key=lambda r: r.part)
    for speaker in ("a", "b", "late"):
        own = [r for r in found if r.speaker == speaker]
        whole = [m for r in own for m in r.messages[-r.n_turns:]]
        assert [(m.role, m.text) for m in whole] == [
            ("system" if name == "system" else "assistant" if name == speaker else "user", text) for _, _, name, text in rows]
        assert [[m.text for m in r.messages[:-r.n_turns]] for r in own] == [[], ["0"], ["0", str(PART_TURNS + 5)]]
        assert all(len(r.masks) == len(r.messages) == r.prompt.count("<|im_end|>") for r in own)


def test_odd_rows(spark):
    rows = [(1, 0, None, "a"), (1, 0, None, "a"), (1, 0, "u", "b"), (2, None, "u", "x"), (None, 0, "u", "x"), (3, 0, "system", "alone"), (4, 0, "u", "")]
    found = rotated(spark, rows)
    assert sorted((r.conv_id, r.speaker, r.masks) for r in found.collect()) == [(1, "u", [1, 0]), (1, "unknown", [0, 1]), (4, "u", [1])]
    assert rotated(spark, rows).where("false").count() == 0
