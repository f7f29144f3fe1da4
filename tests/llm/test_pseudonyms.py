"""Pseudonyms: formats, validity, links between documents. All personal values here are made up."""

import re
from datetime import date

from pyspark.sql import functions as F

from probeflow.llm.pseudonyms import DATE_SIDES, feistel, permuted_digits, pseudonymise
from texts import none, odd


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pseudonymise(docs, "a key").orderBy("doc_id").collect()]


def test_formats(spark):
    card, grouped, born, german, phone, address = replaced(
        spark, ["card 4539578763621486!", "4539-5787-6362-1486", "1984-02-29", "29.02.1984", "+1 (788) 555-2942", "10.1.2.3."]
    )
    assert luhn(card) and re.fullmatch(r"card \d{16}!", card) and "4539578763621486" not in card
    assert grouped.replace("-", "") == card[5:-1]
    assert date.fromisoformat(born).strftime("%d.%m.%Y") == german and born != "1984-02-29"
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone) and phone != "+1 (788) 555-2942"
    assert all(0 <= int(x) < 256 for x in address[:-1].split(".")) and address != "10.1.2.3."


def test_telephone_numbers_of_other_countries(spark):
    given = ["+49 30 12345678", "555 123 4567", "+33 1 23 45 67 89", "+44 (0)20 7946 0958", "+49 30 / 1234567", "030 12345678", "01 23 45 67 89", "+1 555 123 4567"]
    found = replaced(spark, [f"call {x}, now" for x in given])
    for old, new in zip(given, found):
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"call {old}, now") and old not in new
        assert old[0] != "+" or new[5:8] == old[:3]
    assert found[-1] == found[1].replace("call ", "call +1 ")


def test_cards_in_three_groups(spark):
    spaced, whole = replaced(spark, ["3782 822463 10005", "378282246310005"])
    assert re.fullmatch(r"\d{4} \d{6} \d{5}", spaced) and luhn(spaced)
    assert spaced.replace(" ", "") == whole != "378282246310005"


def test_ibans(spark):
    rest = lambda iban: int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97
    given = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB29NWBK60161331926819", "AT61 1904 3002 3457 3201 BIC", "DE88370400440532013000"]
    spaced, whole, british, austrian, wrong = replaced(spark, given)
    assert spaced.replace(" ", "") == whole != given[1] and rest(whole) == 1 and whole[:2] == "DE"
    assert re.fullmatch(r"GB\d\dNWBK\d{14}", british) and british != given[2] and rest(british) == 1
    assert austrian.endswith(" BIC") and austrian != given[3] and rest(austrian[:-4].replace(" ", "")) == 1
    assert wrong == given[4]


def test_what_stays(spark):
    texts = ["4539578763621487", "1985-02-29", "1.2.3.4.5", "999.1.1.1", "12345", "a, b.", ""]
    assert replaced(spark, texts) == texts


def test_permutations_are_one_to_one(spark):
    three = spark.range(1000).select(permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("x"))
    assert three.distinct().count() == 1000
    sides = tuple(map(F.lit, DATE_SIDES))
    days = spark.range(17 * 4297).select(feistel(F.floor(F.col("id") / 4297), F.col("id") % 4297, sides, F.lit("d"), "k").alias("x"))
    assert days.distinct().count() == 17 * 4297


def test_mail_and_odd_rows(spark):
    first, second = replaced(spark, ["to Jo.81@mail.example.com, now", "jo.81@mail.example.com"])
    assert first == f"to {second}, now" and second.endswith("@mail.example.com") and "jo" not in second[:3]
    rows = pseudonymise(odd(spark), "k").collect()
    assert sorted(r.text or "" for r in rows) == sorted(r.text or "" for r in odd(spark).collect())
    assert pseudonymise(none(spark), "k").count() == 0
