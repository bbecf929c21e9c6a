from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import functions as F

from gridmetrics.llm.pseudonyms import pseudonymize
from tests.llm.made_up import ODD, documents

# All values below are made up for the test.
TEXTS = {
    1: "Card 4111111111111111, again 4111 1111 1111 1111, phone +1 (017) 555-7713.",
    2: "Mail jane.42@mail7.example.com or JANE.42@MAIL7.EXAMPLE.COM; host 192.168.0.1, not 999.1.1.1 or 1.2.3.4.5",
    3: 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff", id 123-45-6789',
    4: "Born 1985-03-02, that is 02.03.1985 or 3/2/1985; not 31.02.2001; leap day 2000-02-29",
    5: "card 4111111111111111",
}


def checksum(number: str) -> int:
    return sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(number))) % 10


def replaced(spark, texts: dict, key: str = "key") -> dict:
    docs = documents(spark, list(texts.items()))
    return {r.doc_id: r.text for r in pseudonymize(docs, key).collect()}


def test_formats_and_links(spark):
    new = replaced(spark, TEXTS)
    shape = lambda t: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", t)))
    assert shape(new[1]) == shape(TEXTS[1])
    card, spaced = re.search(r"Card (\d+), again ([\d ]+),", new[1]).groups()
    assert card == spaced.replace(" ", "") != "4" + "1" * 15 and checksum(card) == 0
    assert new[5] == f"card {card}"
    small, capital = re.search(r"Mail (\S+) or (\S+);", new[2]).groups()
    assert small.endswith(".com") and capital.endswith(".COM") and "jane" not in new[2].lower()
    assert "999.1.1.1 or 1.2.3.4.5" in new[2] and "192.168.0.1" not in new[2]
    assert all(0 <= int(o) < 256 for o in re.search(r"host ([\d.]+),", new[2])[1].split("."))
    assert re.fullmatch(r'token = "[0-9a-f]{40}", id \d{3}-\d{2}-\d{4}', new[3]) and "24be" not in new[3]
    iso, german, american = re.search(r"Born (\S+), that is (\S+) or (\S+);", new[4]).groups()
    day = date.fromisoformat(iso)
    assert german == f"{day:%d.%m.%Y}" and american == f"{day.month}/{day.day}/{day.year}" and day != date(1985, 3, 2)
    assert "31.02.2001" in new[4] and re.search(r"leap day \d{4}-02-29", new[4])
    assert replaced(spark, TEXTS) == new != replaced(spark, TEXTS, "other key")


def test_only_valid_card_numbers_are_replaced(spark):
    # Made-up numbers: an order number, a book number and a time in milliseconds are no cards.
    texts = {1: "order 4111111111111112, book 978-3-16-148410-0", 2: "card 4111111111111111",
             3: "1700000000001 192.168.0.1", 4: "1234567890123456 123-45-6789", 5: "4111 1111 1111 1111 123", 6: "No 12345 4111 1111 1111 1111"}
    found = {r.doc_id: r for r in pseudonymize(documents(spark, list(texts.items())), "key", count_column="n_replaced").collect()}
    assert {i: r.n_replaced for i, r in found.items()} == {1: 0, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1}
    new = {i: r.text for i, r in found.items()}
    card = new[2].removeprefix("card ")
    spaced = " ".join(card[i:i + 4] for i in range(0, 16, 4))
    assert new[1] == texts[1] and card != "4111111111111111" and checksum(card) == 0
    assert new[3].startswith("1700000000001 ") and "192.168.0.1" not in new[3]
    assert new[4].startswith("1234567890123456 ") and "123-45-6789" not in new[4]
    assert new[5] == f"{spaced} 123" and new[6] == f"No 12345 {spaced}"


def test_one_phone_number_keeps_one_pseudonym(spark):
    notations = ["555-123-4567", "(555) 123-4567", "555.123.4567", "+1 555-123-4567", "+1 (555) 123 4567", "+15551234567"]
    new = replaced(spark, {**dict(enumerate(notations)), 99: "555-123-4568"})
    digits = {i: re.sub("[^0-9]", "", t)[-10:] for i, t in new.items()}
    assert len({digits[i] for i in range(len(notations))}) == 1 and digits[0] != digits[99] and digits[0] != "5551234567"
    assert [re.sub("[0-9]", "0", new[i]) for i in range(6)] == [re.sub("[0-9]", "0", t) for t in notations] and new[3].startswith("+1 ")


def test_version_numbers_are_no_addresses(spark):
    new = replaced(spark, {1: "version 10.2.3.4 and v10.2.3.4", 2: "host 10.2.3.4"})
    assert new[1] == "version 10.2.3.4 and v10.2.3.4" and new[2] != "host 10.2.3.4"


def test_different_values_never_meet(spark):
    days = [date(1900, 1, 1) + timedelta(d) for d in range(0, 73049, 7)]
    texts = {i: f"{d} {i:03d}-00-{i % 10000:04d} 10.0.{i // 256}.{i % 256}" for i, d in enumerate(days[:1000])}
    parts = list(zip(*(t.split() for t in replaced(spark, texts).values())))
    assert [len(set(p)) for p in parts] == [1000] * 3


def test_odd_rows(spark):
    docs = documents(spark, ODD + ODD[:3])
    new = pseudonymize(docs, "it's a \\ key", count_column="n_replaced")
    assert new.columns == [*docs.columns, "n_replaced"]
    assert new.where(F.col("n_replaced") != 0).count() == 0
    assert new.drop("n_replaced").exceptAll(docs).count() == 0 == docs.exceptAll(new.drop("n_replaced")).count()
    assert pseudonymize(docs.where("false"), "k").count() == 0
