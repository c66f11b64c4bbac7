"""Test keyed permutations and pseudonymisation. All numbers, addresses and secrets are fake."""

import ipaddress
import re
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import edge_case_rows, corpus, load_texts_by_id
from tests.support import get_dataset_dir, rows
from tillhouse.llm import pii, queries
from tillhouse.llm.feistel import Cipher, Permutation

SECRET_KEY = b"made up for the test"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "219-09-9999": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "1987-06-05": "date",
    "29.02.2000": "date",
    "5/6/1987": "date",
    "05-JUN-1987": "date",
    "9 September 2001": "date",
    "March 15, 1987": "date",
    "June 3rd, 1987": "date",
    "05th May 1987": "date",
    "21st of October 1987": "date",
    "5. März 1987": "date",
    "14 AOÛT 1987": "date",
    "5 de marzo de 1987": "date",
    "2001:db8:85a3::8a2e:370:7334": "ipv6",
    "FD12:0456::00AB": "ipv6",
    "Zoë.Doe7@mail.example.com": "email",
    "Иван.Петров@пример.рф": "email",
    "Οδυσσέας.Straße@παράδειγμα.gr": "email",
    "张三@例子.cn": "email",
    "zoe\u0308@cafe\u0301.example": "email",
    "सीता@उदाहरण.भारत": "email",
}


def replaced(text, key=SECRET_KEY):
    return pii.rewrite(text, Cipher(key))[0]


def shape(text):
    return [unicodedata.category(c) if c.isalnum() else c for c in text]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_bijective_and_invertible(size):
    permutation = Permutation(SECRET_KEY, "test", size)
    images = [permutation.forward(value) for value in range(size)]
    assert (
        sorted(images)
        == [permutation.backward(image) for image in images]
        == list(range(size))
    )
    assert size == 1 or all(
        Cipher(SECRET_KEY).number("test", n, size) != n for n in range(size)
    )


@pytest.mark.parametrize("value, kind", PII_SAMPLES.items())
def test_pseudonym_is_format_preserving_key_dependent_and_reversible(value, kind):
    text, spans = pii.rewrite(f"é\nsee {value}, please", Cipher(SECRET_KEY))
    pseudonym = text[6 : 6 + len(value)]
    assert (
        spans == [(kind, 6, 6 + len(value))] and text == f"é\nsee {pseudonym}, please"
    )
    assert shape(pseudonym) == shape(value)
    assert len({value, pseudonym, replaced(value, b"another key")}) == 3
    assert pii.rewrite(pseudonym, Cipher(SECRET_KEY, reverse=True))[0] == value


def test_pseudonyms_pass_checksum_and_format_validation():
    card_digits = [int(digit) for digit in replaced("4111111111111111")]
    assert (
        sum(
            card_digits[1::2]
            + [sum(divmod(2 * digit, 10)) for digit in card_digits[::2]]
        )
        % 10
        == 0
    )
    iban = replaced("DE89370400440532013000")
    assert iban[:2] == "DE" and int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    assert ipaddress.ip_address(replaced("255.255.10.0")).version == 4
    assert date.fromisoformat(replaced("2024-02-29T10:00")[:10]) != date(2024, 2, 29)


def test_pseudonyms_are_consistent_across_formats():
    def pseudonym_digits(text):
        return re.sub(r"\D", "", replaced(text))

    assert pseudonym_digits("4111111111111111") == pseudonym_digits(
        "4111-1111-1111-1111"
    )
    assert pseudonym_digits("+1 (202) 555-0143") == "1" + pseudonym_digits(
        "202-555-0143"
    )
    assert replaced("1987-06-05").split("-") == replaced("05.06.1987").split(".")[::-1]
    assert replaced("JO@EXAMPLE.COM") == replaced("jo@example.com").upper()
    assert replaced("ИВАН@ПРИМЕР.RU") == replaced("иван@пример.ru").upper()
    assert (
        replaced("05 Jun 1987")
        == f"{date.fromisoformat(replaced('1987-06-05')):%d %b %Y}"
    )
    address = ipaddress.ip_address("2001:db8::a:1")
    assert (
        replaced(address.exploded)
        == ipaddress.ip_address(replaced(address.compressed)).exploded
    )


def test_ordinal_suffix_matches_pseudonymised_day():
    suffixes = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
    dates = (
        f"{day} Jan {year}" for day in ("4th", "14th") for year in range(1900, 2100)
    )
    days = {replaced(date_str).split()[0] for date_str in dates}
    assert days == {f"{day}{suffixes.get(day, 'th')}" for day in range(1, 32)}


def test_detects_pii_in_scripts_without_spaces():
    text = "请联系{}，电话是{}谢谢"
    values = ["jo@example.com", "202-555-0143"]
    assert replaced(text.format(*values)) == text.format(*map(replaced, values))


@settings(max_examples=500)
@given(
    st.text(
        st.characters(categories=["L", "N"], max_codepoint=0xDFF),
        min_size=1,
        max_size=20,
    )
)
def test_unicode_email_is_pseudonymised_and_round_trips(local_part):
    pseudonym = replaced(email := f"{local_part}@пример.org")
    assert pseudonym != email and len(pseudonym) == len(email)
    assert pii.rewrite(pseudonym, Cipher(SECRET_KEY, reverse=True))[0] == email


@pytest.mark.parametrize(
    "label, secret",
    [
        ('token = "', "0123456789abcdef0123"),
        ("API_KEY: ", "Zx9_qwertyUIOP-123"),
        ("ghp_", "aB3" * 9),
        ("Authorization: Bearer ", "madeUp1.forThe-2.test_3"),
        ("sk_live_", "madeUp42" * 3),
        ("xoxb-", "1234-5678-madeUpForTheTest"),
        ("AIza", "made-Up" * 5),
    ],
)
def test_replaces_secret_and_preserves_prefix(label, secret):
    text = replaced(label + secret)
    assert (
        text.startswith(label)
        and secret not in text
        and shape(text) == shape(label + secret)
    )
    assert pii.rewrite(text, Cipher(SECRET_KEY, reverse=True))[0] == label + secret


def test_values_that_fail_validation_are_unchanged():
    text = (
        "4111111111111112, DE00370400440532013000, 666-12-3456, 300.1.2.3, 1.2.3.4.5, 2023-02-30, "
        "version 2.0.1 of 1999 costs $1,234.50; the key: short; ask-me @home; "
        "monkey: Cercopithecoidea; rows[2000::2], abc::def, 20:01:30, 2001:12:30, "
        "3a:bc:de:f0:12:34, 30 February 2001, 0 May 2001, May 2001, release 1.2.2019, x202-555-0143"
        ", the bearer uncharacteristically smiled, 31. Juni 1987, 30 de febrero de 2001"
    )
    assert pii.rewrite(text, Cipher(SECRET_KEY)) == (text, [])


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from([*PII_SAMPLES, *"+-. (@9aİßK\n", "key=", "sk-"])).map(
        "".join
    )
)
def test_rewrite_preserves_length_and_only_changes_reported_spans(text):
    rewritten, spans = pii.rewrite(text, Cipher(SECRET_KEY))
    span_positions = {pos for _, start, end in spans for pos in range(start, end)}
    changed_positions = {
        pos
        for pos, (old, new) in enumerate(zip(text, rewritten, strict=True))
        if old != new
    }
    assert changed_positions <= span_positions


def test_rows_without_pii_are_unchanged(spark):
    docs = corpus(spark, edge_case_rows())
    assert rows(pii.pseudonymise(docs, SECRET_KEY)) == rows(docs)
    assert (
        rows(pii.pseudonymise(docs, SECRET_KEY, spans="found"), "found")
        == [([],)] * docs.count()
    )
    assert rows(pii.pseudonymise(corpus(spark, []), SECRET_KEY)) == []


def test_pseudonyms_are_consistent_across_partitions_and_reversible(spark):
    docs = corpus(
        spark, [(n, "x " * 20_000 * n + "192.0.2.17") for n in range(6)]
    ).repartition(6)
    pseudonymised_df = pii.pseudonymise(docs, SECRET_KEY)
    assert {text[-10:] for (text,) in rows(pseudonymised_df, "text")} == {
        replaced("192.0.2.17")
    }
    assert rows(pii.restore(pseudonymised_df, SECRET_KEY)) == rows(docs)


def test_replaces_corpus_pii_without_false_positives(spark):
    pii_pattern = re.compile(
        r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|[0-9a-fA-F]{40}|\b4\d{15}"
    )
    original_texts = load_texts_by_id()
    result_df = queries.pseudonymised_documents(spark, get_dataset_dir("sf0.01"))
    for doc_id, text, n_replaced in rows(result_df, "doc_id", "text", "n_replaced"):
        matches = pii_pattern.findall(original_texts.pop(doc_id))
        assert not [value for value in matches if value in text and not value.isdigit()]
        assert n_replaced <= len(matches) + len(re.findall(r"\d{16}", text))
    assert not original_texts
