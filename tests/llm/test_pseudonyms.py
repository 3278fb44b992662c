import ipaddress
import random
import re
import unicodedata
from datetime import date, datetime

import pytest

from sectorstats.llm import pseudonyms
from sectorstats.llm.pseudonyms import (
    FeistelPermutation,
    SubstitutionCipher,
    pseudonymise,
    replace_pii,
)
from tests.compare import assert_rows, data_dir
from tests.llm.corpus import frame, generate_text, sample_rows

# The key and all PII in this module are synthetic test data.
KEY = b"a key for the tests"
VALUES = [
    ("email", "Jo.Müller7@example.org"),
    ("email", "Иван@example.ru"),
    ("email", "İpek@example.org"),
    ("email", "用户@example.cn"),
    ("iban", "gb82 west 1234 5698 7654 32"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("card", "9000000000000001"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "+44 20 7946 0018"),
    ("phone", "+44 (0)20 7946 0018"),
    ("phone", "+49 30 1234567"),
    ("phone", "+49 (0) 30 / 1234567"),
    ("phone", "+33 1 23 45 67 89"),
    ("phone", "202 555 0143"),
    ("phone", "030 12345678"),
    ("ip", "2001:db8:85a3::8a2e:370:7334"),
    ("ip", "192.0.2.44"),
    ("date", "1984-02-29"),
    ("date", "31.12.1999"),
]


def pseudonymize_value(value, key=KEY):
    return replace_pii(value, SubstitutionCipher(key))[0]


def shape(value):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in value
    )


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(KEY, "tweak", size)
    encrypted = [permutation.encrypt(value) for value in range(size)]
    assert (
        sorted(encrypted)
        == [permutation.decrypt(value) for value in encrypted]
        == list(range(size))
    )


def test_substitution_has_no_collisions_or_fixed_points():
    substitutes = [
        SubstitutionCipher(KEY).number(value, 500, "tweak") for value in range(500)
    ]
    assert sorted(substitutes) == list(range(500)) and all(
        old != new for old, new in enumerate(substitutes)
    )


@pytest.mark.parametrize("kind, value", VALUES)
def test_pseudonym_is_format_preserving_and_reversible(kind, value):
    text, spans = replace_pii(f"😀 see {value}.", SubstitutionCipher(KEY))
    assert spans == [(kind, 6, 6 + len(value))]
    assert text == f"😀 see {pseudonymize_value(value)}." and shape(
        pseudonymize_value(value)
    ) == shape(value)
    assert (
        len(
            {
                value,
                pseudonymize_value(value),
                pseudonymize_value(value, b"another key"),
            }
        )
        == 3
    )
    assert replace_pii(text, SubstitutionCipher(KEY, -1)) == (f"😀 see {value}.", spans)


def test_card_and_iban_pseudonyms_have_valid_checksums():
    card_digits = [
        int(digit) for digit in reversed(pseudonymize_value("4111111111111111"))
    ]
    assert (
        sum(card_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[1::2])
    ) % 10 == 0
    iban = pseudonymize_value("DE89370400440532013000")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_pseudonym_is_consistent_across_formats():
    assert pseudonymize_value("4111-1111-1111-1111").replace(
        "-", ""
    ) == pseudonymize_value("4111111111111111")
    assert re.sub(
        r"\D", "", pseudonymize_value("+1 (202) 555-0143")
    ) == "1" + pseudonymize_value("202-555-0143").replace("-", "")
    assert (
        pseudonymize_value("+44 20 7946 0018")
        == f"+44 {pseudonymize_value('020 7946 0018')[1:]}"
    )
    assert pseudonymize_value("GB82WEST12345698765432").lower() == pseudonymize_value(
        "gb82west12345698765432"
    )
    assert (
        len(
            {
                ipaddress.ip_address(pseudonymize_value(address))
                for address in ("2001:db8::a1", "2001:0DB8:0:0:0:0:0:00A1")
            }
        )
        == 1
    )
    day = date.fromisoformat(pseudonymize_value("1999-12-31"))
    assert (
        pseudonymize_value("31.12.1999 or December 31, 1999")
        == f"{day:%d.%m.%Y} or {day:%B %d, %Y}"
    )


@pytest.mark.parametrize(
    "text",
    [
        "4111 1111 1111 1112",
        "666-12-3456",
        "300.1.2.3",
        "1.2.3.4.5",
        "2023-02-30",
        "Version 2.0 of 1999",
        "a @ b",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert replace_pii(text, SubstitutionCipher(KEY)) == (text, [])


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "clean"),
        (None, "192.0.2.44"),
        (4, f"{long_text} 192.0.2.44"),
        (3, "clean"),
    ]
    expected = [
        (doc_id, text and text.replace("192.0.2.44", pseudonymize_value("192.0.2.44")))
        for doc_id, text in rows
    ]
    assert_rows(pseudonymise(frame(spark, rows), KEY).drop("spans"), expected)
    assert pseudonymise(frame(spark, []), KEY).isEmpty()


def test_job_replaces_pii_and_is_reversible(spark, settings):
    settings({pseudonyms.SECRET_CONF_KEY: KEY.decode()})
    original_rows = sample_rows("documents", "doc_id", "text")
    pseudonymized_df = pseudonyms.personal_data_pseudonyms(spark, data_dir("sf0.01"))
    texts = {row.doc_id: row.text for row in pseudonymized_df.collect()}
    pii_pattern = r"\S+@\S+|\+1 \(\d+\) [\d-]+|\d+\.\d+\.\d+\.\d+"
    pii_values = [
        (doc_id, value)
        for doc_id, text in original_rows
        for value in re.findall(pii_pattern, text)
    ]
    assert pii_values and not any(
        value in texts[doc_id] for doc_id, value in pii_values
    )
    assert_rows(
        pseudonymise(pseudonymized_df, KEY, restore=True).drop("spans"), original_rows
    )


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("IBAN ", "AT61 1904 3002 3457 3201", " BIC follows"),
        ("pay ", "BE68539007547034", " 250 EUR"),
        ("paid in 2024 ", "4111 1111 1111 1111", "."),
        ("row 7:", "4111111111111111", ""),
        ("order XY12 ", "4111 1111 1111 1111", ""),
    ],
)
def test_detects_pii_adjacent_to_words_or_numbers(before, value, after):
    pseudonym, _ = replace_pii(value, SubstitutionCipher(KEY))
    pseudonymized, spans = replace_pii(before + value + after, SubstitutionCipher(KEY))
    assert pseudonym != value and pseudonymized == before + pseudonym + after
    assert [span[1:] for span in spans] == [(len(before), len(before + value))]
    assert (
        replace_pii(pseudonymized, SubstitutionCipher(KEY, -1))[0]
        == before + value + after
    )


def test_pseudonym_preserves_unicode_script():
    local_part = (
        pseudonymize_value("иван.αβγ@example.ru").partition("@")[0].replace(".", "")
    )
    assert [unicodedata.name(letter).split()[0] for letter in local_part] == [
        "CYRILLIC"
    ] * 4 + ["GREEK"] * 3


@pytest.mark.parametrize("kind, value", VALUES)
def test_pseudonym_is_stable_and_preserves_random_context(kind, value):
    rng = random.Random(value)

    def random_token():
        return rng.choice(
            ["hours", "EUR", "is", "Tel:", str(rng.randrange(10 ** rng.randint(1, 6)))]
        )

    for _ in range(300):
        before = random_token() + rng.choice([" ", ". ", "\n"])
        after = rng.choice([" ", ". ", ", "]) + random_token()
        is_ambiguous_card = (
            kind == "card"
            and re.match(pseudonyms._CARD_ISSUER_PATTERN, before)
            and is_card_number((before + value)[:19])
        )
        assert (
            is_ambiguous_card
            or pseudonymize_value(before + value + after)
            == before + pseudonymize_value(value) + after
        )


def test_numeric_prefix_rarely_causes_false_card_match():
    card = "4111 1111 1111 1111"
    n_mismatches = sum(
        not pseudonymize_value(f"{prefix} {card}").endswith(pseudonymize_value(card))
        for prefix in range(1000, 10_000)
    )
    assert n_mismatches / 9000 < 0.035


def is_card_number(text):
    digits = [int(digit) for digit in reversed(text) if digit.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return shape(text) in ("9999 9999 9999 9999", "9" * 16) and checksum % 10 == 0


def reference_pii_kind(text):
    """Classify the whole string using stdlib parsers and checksums, independently of the production regexes."""
    parsers = [
        ("ip", ipaddress.ip_address),
        ("date", lambda value: datetime.strptime(value, "%Y-%m-%d")),
    ]
    for kind, parse in parsers:
        try:
            return parse(text) and kind
        except ValueError:
            continue
    if shape(text) == "AA" + "9" * 20 and int(f"{text[4:]}1314{text[2:4]}") % 97 == 1:
        return "iban"
    return "card" if is_card_number(text) else None


def test_spans_match_brute_force_ngram_scan():
    rng = random.Random(9)
    value_factories = [
        lambda: " ".join(str(rng.randrange(1000, 10_000)) for _ in range(4)),
        lambda: str(rng.randrange(10**15, 10**16)),
        lambda: f"DE{rng.choice([89, 88])}370400440532013000",
        lambda: ".".join(str(rng.randrange(300)) for _ in range(rng.randint(3, 5))),
        lambda: rng.choice(["2001:", "2001::"])
        + ":".join(f"{n:x}" for n in rng.sample(range(4096), 6)),
        lambda: f"{rng.randrange(1900, 2100)}-{rng.randrange(15):02}-{rng.randrange(35):02}",
    ]
    text = " and ".join(rng.choice(value_factories)() for _ in range(600))
    word_spans = [word.span() for word in re.finditer(r"\S+", text)]
    ngram_spans = (
        (start, end)
        for i, (start, _) in enumerate(word_spans)
        for _, end in word_spans[i : i + 8]
    )
    expected = [
        (kind, start, end)
        for start, end in ngram_spans
        if (kind := reference_pii_kind(text[start:end]))
    ]
    assert (
        len(expected) > 150
        and replace_pii(text, SubstitutionCipher(KEY))[1] == expected
    )


def test_writing_output_requires_configured_secret(spark, tmp_path):
    with pytest.raises(ValueError, match=pseudonyms.SECRET_CONF_KEY):
        pseudonyms.personal_data_pseudonyms(spark, data_dir("sf0.001"), str(tmp_path))
