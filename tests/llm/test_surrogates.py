"""Surrogates of personal data.  All people, numbers and addresses are made
up for the tests."""

import re

import pytest

from forecourt.llm import surrogates
from forecourt.llm.surrogates import replace_personal_data

DOCUMENT = "doc_id long, text string"


def replaced(spark, texts, secret="k"):
    df = spark.createDataFrame(list(enumerate(texts)), DOCUMENT)
    rows = replace_personal_data(df, secret).collect()
    return [r["text"] for r in sorted(rows, key=lambda r: r["doc_id"])], [r["n_replaced"] for r in sorted(rows, key=lambda r: r["doc_id"])]


@pytest.mark.parametrize("entity, form", [
    ("ann.lee34@mail7.example.com", r"[a-z]{14}@example\.com"),
    ("+1 (017) 555-7713", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    ("97.51.17.173", r"\d{1,3}(\.\d{1,3}){3}"),
    ("4845168114407329", r"4\d{15}"),
    ("4845-1681-1440-7329", r"4\d{3}-\d{4}-\d{4}-\d{4}"),
    ("04dbebab91ab85687d33eeaaf9ac699e1188f962", r"[0-9a-f]{40}"),
    ("Mr. John Smith", r"Mr\. [A-Z][a-z]+n [A-Z][a-z]+rson"),
    ("Mrs Smith", r"Mrs [A-Z][a-z]+rson"),
    ("Frau Anna Müller", r"Frau [A-Z][a-z]+lia [A-Z][a-z]+rson"),
    ("госпожа Анна Петрова", r"госпожа [А-Я][а-я]+лия [А-Я][а-я]+рова"),
    ("κυρία Μαρία Παππά", r"κυρία [Α-Ω][α-ως]+λια [Α-Ω][α-ως]+ριδου"),
    ("Dr. Jane Doe", r"Dr\. [A-Z][a-z]+l [A-Z][a-z]+rson"),
    ("Prof. Li Wei", r"Prof\. [A-Z][a-z]+l [A-Z][a-z]+rson"),
    ("2001:db8:0:0:8a2e:370:7334:1", r"[0-9a-f]{4}(:[0-9a-f]{4}){7}"),
    ("2001:db8::7334", r"[0-9a-f]{4}(:[0-9a-f]{4}){7}"),
    ("DE44 5001 0517 5407 3249 31", r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d"),
])
def test_surrogates_keep_type_and_format(spark, entity, form):
    (text,), (n,) = replaced(spark, [f"Write to {entity}, please."])
    assert n == 1 and entity not in text
    assert re.fullmatch(rf"Write to {form}, please\.", text), text


def test_phones_of_any_grouping_are_replaced(spark):
    phones = ["+7 (912) 345-67-89", "8-912-345-67-89", "8 (912) 345-67-89", "89123456789", "+33 1 23 45 67 89",
              "01 23 45 67 89", "01.23.45.67.89", "+1 (017) 555-7713"]
    texts, n = replaced(spark, [f"Call {p}, please." for p in phones])
    assert n == [1] * len(phones)
    for phone, text in zip(phones, texts):
        form = re.sub(r"\d", "0", f"Call {phone}, please.")
        assert re.sub(r"\d", "0", text) == form and phone not in text


def test_dates_and_other_numbers_are_no_phones(spark):
    texts = ["on 2024-01-15 and 15.01.2024", "from 1939-1945", "pi is 3.14159265.", "item 12345678", "pages 10 20 30 40 50",
             "years 2019 2020 2021", "2018 2019 2020 2021 2022", "3 5 7 11 13 17", "1 000 000 000 won", "ISBN 978-3-16-148410-0",
             "version 10.0.19041.1", "call on 2024-01-15", "at 12:30:45", "std::vector::end"]
    assert replaced(spark, texts) == (texts, [0] * len(texts))


def test_one_entity_has_one_surrogate_in_all_spellings_and_documents(spark):
    texts, n = replaced(spark, ["call +1 (017) 555-7713 or Ann@x.org", "1 017 555 7713; ann@X.org", None, "", "no data 12 3.5"])
    digits = [re.sub(r"\D", "", re.split(" or |;", t)[0]) for t in texts[:2]]
    assert digits[0] == digits[1] != "10175557713"
    assert texts[0].split()[-1] == texts[1].split()[-1]
    assert texts[2:] == [None, "", "no data 12 3.5"] and n == [2, 2, 0, 0, 0]


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    # Numbers of nine digits of which only the last is drawn: ten entities for ten values and more.
    real = surrogates.random_digits
    monkeypatch.setattr(surrogates, "random_digits",
                        lambda seed, part: surrogates.F.concat(surrogates.F.lit("0" * 10), real(seed, part)))
    numbers = [f"+{17017555770 + i}" for i in range(12)]
    texts, _ = replaced(spark, numbers)
    assert len(set(texts)) == 12 and not set(texts) & set(numbers)


def test_other_columns_and_repeated_rows_are_kept(spark):
    df = spark.createDataFrame([(None, "a@b.org", "x", 9)] * 2 + [(None, "c@b.org", None, None)],
                               "doc_id long, text string, at string, n_replaced int")
    got = replace_personal_data(df, "k")
    assert got.columns == ["doc_id", "text", "at", "n_replaced"]
    rows = got.collect()
    assert len(rows) == 3 and len({r["text"] for r in rows}) == 2 and {r["n_replaced"] for r in rows} == {1}
    assert replace_personal_data(df.limit(0), "k").count() == 0


def test_long_texts_keep_everything_between_mentions(spark):
    filler = "x" * 30_000 + " "
    (text,), (n,) = replaced(spark, [(filler + "a@b.org ") * 20])
    assert n == 20 and text.replace(text[30_001:].split(" ")[0], "a@b.org") == (filler + "a@b.org ") * 20


def test_all_forms_of_a_name_match(spark):
    (text, other), n = replaced(spark, ["Mr John Smith met Mr Smith. John Smith left, Dr John Smith too. John Smithson stayed.",
                                        "Mrs Smith and John Smith"])
    given, surname = re.match(r"Mr (\w+) (\w+) ", text).groups()
    assert text == (f"Mr {given} {surname} met Mr {surname}. {given} {surname} left, Dr {given} {surname} too. "
                    "John Smithson stayed.")
    assert other == f"Mrs {surname} and John Smith" and n == [4, 1]


def test_very_long_addresses(spark):
    texts, n = replaced(spark, ["a@b" + ".c" * 100_000, "1." * 50_000, "+" + "1 " * 50_000, "a:" * 50_000, "A" * 100_000])
    assert n[0] == 1 and texts[0].endswith("@example.com")
