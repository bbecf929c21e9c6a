from __future__ import annotations

import re

from gridmetrics.llm.repeated_text import remove_repeated_text
from tests.llm.made_up import ODD, documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows: list[tuple], window: int) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(r for r in rows if r[0] is not None):
        found = WORD.findall(text or "")
        gone = [False] * len(found)
        for i in range(len(found) - window + 1):
            w = tuple(found[i:i + window])
            if w in seen:
                gone[i:i + window] = [True] * window
            seen.add(w)
        result[doc_id] = (len(found), sum(gone), " ".join(w for w, g in zip(found, gone) if not g))
    return result


def passages() -> list[tuple]:
    shared, rows = words(1, 60), []
    for i in range(40):
        own = words(100 + i, 50 + 7 * i)
        cut = shared[i % 25:i % 25 + 18 + i]  # from just below a window to the whole passage
        rows.append((1000 - i, " ".join(own[:i]) + "\n" + " ".join(cut) + "\t" + " ".join(own[i:])))
    rows += [(i, " ".join(shared)) for i in range(5)]                       # exact copies
    rows += [(50, " ".join(words(9, 30) * 4)), (51, "same " * 100), (52, "same " * 19)]  # repeats within a text
    return rows


def test_equals_a_search_for_every_window(spark):
    rows = passages() + [r for r in ODD if r[0] is not None and len(r[1] or "") < 1000]
    for window in (20, 6):
        found = remove_repeated_text(documents(spark, rows), window=window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == brute_force(rows, window)


def test_factors_name_an_earlier_source(spark):
    text = words(3, 80)
    rows = [(1, " ".join(text)), (2, "new start " + " ".join(text[10:70]) + " new end")]
    found = {r.doc_id: r for r in remove_repeated_text(documents(spark, rows)).collect()}
    assert found[1].factors == []
    assert [tuple(f) for f in found[2].factors] == [(2, 60, 1, 10)]
    assert found[2].text == "new start new end"


def test_equal_rows_are_not_copies_of_each_other(spark):
    text = words(4, 80)
    rows = [(1, " ".join(text))] * 4 + [(2, "new start " + " ".join(text[10:70]) + " new end")] * 4
    for partitions in (1, 3):
        found = remove_repeated_text(documents(spark, rows, partitions)).collect()
        assert sorted((r.doc_id, r.n_removed, [(f.start, f.length, f.source_id, f.source_start) for f in r.factors]) for r in found) == (
            [(1, 0, [])] * 4 + [(2, 60, [(2, 60, 1, 10)])] * 4)


def test_odd_rows(spark):
    rows = ODD + ODD[3:6] + [(903, "other text, same id")]
    found = remove_repeated_text(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert all(r.n_removed == 0 for r in found)  # equal rows are not copies of each other
    assert sorted(r.text for r in found if r.doc_id in (900, 901, 902)) == ["", "", ""]
    assert remove_repeated_text(documents(spark, ODD).where("false")).count() == 0
