"""Pseudonymise personally identifiable information (PII) with keyed, format-preserving substitution.

Regexes detect numbers, dates and addresses. Each value that passes validation is ranked among all values of its
format, and a Feistel network with cycle walking (Black and Rogaway, 2002) permutes the ranks under a secret key.
Equal values therefore get the same pseudonym across documents, without a lookup table or a shuffle.
"""

import hashlib
import ipaddress
import math
import re
import string
import unicodedata
import warnings
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Spark redacts configs with "secret" in their name from its logs.
SECRET_CONF_KEY = "spark.sectorstats.pseudonyms.secret"
_DEMO_KEY = "a public key for trying the job out"

_FEISTEL_ROUNDS = 10

# Unicode groups scripts into blocks of this many code points. Each task caches the alphabets it has computed.
_UNICODE_BLOCK_SIZE = 128
_ALPHABET_CACHE: dict[str, str] = {}

_MONTH_NAMES = "January February March April May June July August September October November December".split()
_DATE_ORDINAL_RANGE = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

# Matches the one- and two-digit country calling codes; all other codes have three digits.
_CALLING_CODE_PATTERN = re.compile(
    "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|..."
)

# Calling codes by typical national number length. Unlisted codes default to nine digits.
_CALLING_CODES_BY_PHONE_LENGTH = {
    7: "354 372 423",
    8: "45 47 53 65 216 356 357 370 371 386 852 853 965 968 973 974",
    10: "1 7 20 30 39 43 44 49 52 54 55 57 58 63 81 82 90 91 92 98 234 880",
    11: "86",
}
_PHONE_LENGTH_BY_CALLING_CODE = {
    code: n_digits
    for n_digits, codes in _CALLING_CODES_BY_PHONE_LENGTH.items()
    for code in codes.split()
}

# Country codes by IBAN length in characters.
_COUNTRIES_BY_IBAN_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
_IBAN_LENGTH_BY_COUNTRY = {
    country: length
    for length, countries in _COUNTRIES_BY_IBAN_LENGTH.items()
    for country in countries.split()
}

# Matches an IPv6 group, excluding its leading zeros.
_SIGNIFICANT_DIGITS_PATTERN = re.compile("[^0:][^:]*")

# Issuer prefixes of the major card networks.
_CARD_ISSUER_PATTERN = "(?:4|5[1-5]|2[2-7]|3[04-8]|6011|6[245])"


# Keyed permutations


class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)``, determined by a key and a tweak."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._side = math.isqrt(size - 1) + 1
        self._keyed = hashlib.blake2b(
            f"{tweak}/{size}/".encode(), key=hashlib.sha256(key).digest()
        )

    def _mask(self, round_index: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(f"{round_index}/{half}".encode())
        return int.from_bytes(hasher.digest())

    def _forward(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, (left + self._mask(round_index, right)) % self._side
        return left * self._side + right

    def _backward(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_index in reversed(range(_FEISTEL_ROUNDS)):
            left, right = (right - self._mask(round_index, left)) % self._side, left
        return left * self._side + right

    def _walk(self, value: int, permute: Callable[[int], int]) -> int:
        """Cycle-walk until the result is in range, since the network's square domain can exceed ``size``."""
        value = permute(value)
        while value >= self._size:
            value = permute(value)
        return value

    def encrypt(self, value: int) -> int:
        return self._walk(value, self._forward)

    def decrypt(self, value: int) -> int:
        return self._walk(value, self._backward)


class SubstitutionCipher:
    """Maps a value to its successor in a keyed cyclic ordering of its domain, or its predecessor if ``step`` is -1.

    Unlike plain encryption, this never maps a value to itself.
    """

    def __init__(self, key: bytes, step: int = 1):
        self._key = key
        self._step = step

    def number(
        self,
        value: int,
        size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Map a valid number to another number in ``range(size)`` that satisfies ``is_valid``."""
        permutation = FeistelPermutation(self._key, tweak, size)
        position = permutation.encrypt(value)
        while True:
            position = (position + self._step) % size
            if is_valid(substitute := permutation.decrypt(position)):
                return substitute

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Substitute a sequence as one mixed-radix number, keeping each symbol within its own alphabet."""
        rank = 0
        for symbol, alphabet in zip(symbols, alphabets):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        rank = self.number(rank, math.prod(map(len, alphabets)), tweak)
        substitutes = []
        for alphabet in reversed(alphabets):
            rank, position = divmod(rank, len(alphabet))
            substitutes.append(alphabet[position])
        return substitutes[::-1]


# PII formats: detection, validation and format-preserving replacement


def _classify_character(character: str) -> tuple[str, str, bool]:
    """Return a character's Unicode category, its script, and whether it has a reversible case mapping."""
    is_cased = (
        character.swapcase() != character
        and character.swapcase().swapcase() == character
    )
    return (
        unicodedata.category(character),
        unicodedata.name(character, "").partition(" ")[0],
        is_cased,
    )


def _get_alphabet(character: str) -> str:
    """Return all characters of the same class and Unicode block, such as 0-9, a-z or lowercase Cyrillic."""
    if character not in _ALPHABET_CACHE:
        block_start = ord(character) // _UNICODE_BLOCK_SIZE * _UNICODE_BLOCK_SIZE
        char_class = _classify_character(character)
        alphabet = "".join(
            other
            for other in map(chr, range(block_start, block_start + _UNICODE_BLOCK_SIZE))
            if _classify_character(other) == char_class
        )
        _ALPHABET_CACHE.update(dict.fromkeys(alphabet, alphabet))
    return _ALPHABET_CACHE[character]


def _strip_separators(value: str) -> str:
    """Return only the alphanumeric characters of a value."""
    return "".join(filter(str.isalnum, value))


def _restore_separators(value: str, replacements: Iterable[str]) -> str:
    remaining = iter(replacements)
    return "".join(
        next(remaining) if character.isalnum() else character for character in value
    )


def _substitute_characters(
    characters: str,
    tweak: str,
    substitution: SubstitutionCipher,
    alphabets: Sequence[str] = (),
) -> str:
    """Substitute characters within their alphabets, preserving case. ``alphabets`` overrides the leading alphabets."""
    lowercased = [
        character.lower() if character.lower().upper() == character else character
        for character in characters
    ]
    replaced = substitution.symbols(
        lowercased,
        [*alphabets, *map(_get_alphabet, lowercased[len(alphabets) :])],
        tweak,
    )
    return "".join(
        new if old == lowered else new.upper()
        for old, lowered, new in zip(characters, lowercased, replaced)
    )


def _iter_group_prefixes(candidate: str) -> Iterator[str]:
    """Yield each prefix of the candidate that ends with a complete alphanumeric group, shortest first."""
    return (candidate[: group.end()] for group in re.finditer(r"\w+", candidate))


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to the given card digits."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return str(-sum(number // 10 + number % 10 for number in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _replace_email(value: str, substitution: SubstitutionCipher) -> str:
    local_part, domain = value.split("@")
    return f"{_restore_separators(local_part, _substitute_characters(_strip_separators(local_part), f'email {domain.lower()}', substitution))}@{domain}"


def _replace_card_number(value: str, substitution: SubstitutionCipher) -> str | None:
    digits = _strip_separators(value)
    if luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    issuer = re.match(f"{_CARD_ISSUER_PATTERN}|.", digits)[0]
    payload = issuer + _substitute_characters(
        digits[len(issuer) : -1], f"card {issuer}", substitution
    )
    return _restore_separators(value, payload + luhn_check_digit(payload))


def _replace_iban(candidate: str, substitution: SubstitutionCipher) -> str | None:
    """Replace the IBAN at the start of the candidate.

    Only the country's IBAN length distinguishes it from trailing words. If that is unknown, the IBAN must be uppercase.
    """
    country = candidate[:2]
    check_digits = candidate[2:4]
    expected_length = _IBAN_LENGTH_BY_COUNTRY.get(candidate[:2].upper())
    for prefix in _iter_group_prefixes(candidate):
        account = _strip_separators(prefix[4:])
        has_valid_length = (
            len(account) + 4 == expected_length
            if expected_length
            else len(account) > 10 and prefix.isupper()
        )
        if has_valid_length and iban_check_digits(country, account) == check_digits:
            account = _substitute_characters(
                account, f"iban {country.upper()}", substitution
            )
            return _restore_separators(
                prefix, country + iban_check_digits(country, account) + account
            )
    return None


def _replace_ssn(value: str, substitution: SubstitutionCipher) -> str | None:
    def is_valid_ssn(number: int) -> bool:
        area = number // 10**6
        group = number // 10**4 % 100
        serial = number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(_strip_separators(value))
    if not is_valid_ssn(number):
        return None
    return _restore_separators(
        value, f"{substitution.number(number, 10**9, 'ssn', is_valid_ssn):09}"
    )


def _replace_national_number(
    value: str, prefix_length: int, substitution: SubstitutionCipher
) -> str:
    """Replace all but the first ``prefix_length`` digits. The new digits start with 0 only if the originals did."""
    digits = _strip_separators(value)
    first_digit_alphabet = "0" if digits[prefix_length] == "0" else string.digits[1:]
    return _restore_separators(
        value,
        digits[:prefix_length]
        + _substitute_characters(
            digits[prefix_length:], "phone", substitution, [first_digit_alphabet]
        ),
    )


def _replace_nanp_phone(value: str, substitution: SubstitutionCipher) -> str:
    return _replace_national_number(
        value, len(_strip_separators(value)) - 10, substitution
    )


def _replace_prefixed_phone(
    candidate: str, substitution: SubstitutionCipher
) -> str | None:
    """Replace a phone number that starts with a country calling code or the trunk prefix 0.

    The number ends at the group that reaches the country's typical length, or at an unseparated subscriber number,
    so that an unrelated number after it is not consumed.
    """
    code = (
        _CALLING_CODE_PATTERN.match(_strip_separators(candidate))[0]
        if candidate.startswith("+")
        else "0"
    )
    prefix_length = len(code) + ("(0)" in candidate)
    typical_length = _PHONE_LENGTH_BY_CALLING_CODE.get(code, 9)
    phone = None
    for groups in _iter_group_prefixes(candidate):
        n_digits = len(_strip_separators(groups)) - prefix_length
        if (
            (8 if code == "0" else 8 - len(code))
            <= n_digits
            <= typical_length + (2 if phone else 4)
        ):
            phone = groups
            if n_digits >= typical_length or groups[-6:].isdigit():
                break
    return phone and _replace_national_number(phone, prefix_length, substitution)


def _replace_ipv6_address(value: str, substitution: SubstitutionCipher) -> str | None:
    """Replace an IPv6 address, preserving leading zeros so that abbreviation does not affect the pseudonym."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    groups = _SIGNIFICANT_DIGITS_PATTERN.findall(value)
    alphabets = [
        (
            "abcdef"
            if character.isalpha()
            else string.digits if position else string.digits[1:]
        )
        for group in groups
        for position, character in enumerate(group)
    ]
    replaced = iter(
        _substitute_characters("".join(groups), "ipv6", substitution, alphabets)
    )
    return _SIGNIFICANT_DIGITS_PATTERN.sub(
        lambda match: _restore_separators(match[0], replaced), value
    )


def _replace_ip_address(value: str, substitution: SubstitutionCipher) -> str | None:
    octets = value.split(".")
    alphabets = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1] for octet in octets
    ]
    if not all(int(octet) in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(
        map(str, substitution.symbols(list(map(int, octets)), alphabets, "ip"))
    )


def _infer_date_field_order(value: str, first_field: str) -> tuple[str, str, str]:
    if first_field in _MONTH_NAMES or ("/" in value and int(first_field) <= 12):
        return "month", "day", "year"
    return (
        ("year", "month", "day") if len(first_field) == 4 else ("day", "month", "year")
    )


def _date_format_constraints(dt: date) -> tuple[bool, ...]:
    """Return the properties a replacement date must preserve to be formatted and parsed the same way."""
    return dt.month < 10, dt.day < 10, dt.day <= 12


def _replace_date(value: str, substitution: SubstitutionCipher) -> str | None:
    fields = re.findall(r"\w+", value)
    field_order = _infer_date_field_order(value, fields[0])
    field_values = [
        _MONTH_NAMES.index(field) + 1 if field in _MONTH_NAMES else int(field)
        for field in fields
    ]
    try:
        original_date = date(**dict(zip(field_order, field_values)))
    except ValueError:
        return None

    def preserves_format(index: int) -> bool:
        return _date_format_constraints(
            date.fromordinal(_DATE_ORDINAL_RANGE[index])
        ) == _date_format_constraints(original_date)

    new_date = date.fromordinal(
        _DATE_ORDINAL_RANGE[
            substitution.number(
                _DATE_ORDINAL_RANGE.index(original_date.toordinal()),
                len(_DATE_ORDINAL_RANGE),
                "date",
                preserves_format,
            )
        ]
    )
    formatted_fields = (
        (
            _MONTH_NAMES[new_date.month - 1]
            if field in _MONTH_NAMES
            else str(getattr(new_date, name)).zfill(len(field))
        )
        for name, field in zip(field_order, fields)
    )
    return re.sub(r"\w+", lambda _: next(formatted_fields), value)


@dataclass(frozen=True)
class PiiFormat:
    """A PII pattern and its ``replace`` function, which returns a match's pseudonym, or None if it is invalid.

    If ``overshoots`` is set, the match may include trailing text, and the pseudonym's length determines where the
    value ends.
    """

    kind: str
    pattern: str
    replace: Callable[[str, SubstitutionCipher], str | None]
    overshoots: bool = False


_YEAR = "(?:19|20)[0-9]{2}"
_NUMBER = "[0-9]{1,2}"
_MONTH = f"(?:{'|'.join(_MONTH_NAMES)})"

# Boundary assertions: a number must not be part of a longer word or dotted digit sequence.
_START, _END = r"(?<![0-9]\.)", r"(?!\w|\.[0-9])"

_CARD_PATTERN = rf"{_START}[0-9]{{4}}(?:[0-9]{{9,15}}|(?:[ -][0-9]{{4}}){{3}}|[ -][0-9]{{6}}[ -][0-9]{{4,5}}){_END}"
_TRAILING_GROUPS_PATTERN = rf"(?:(?:[ ./-]| [/-] )[0-9]++){{0,6}}{_END}"
_HEX_DIGIT_PATTERN = "[0-9A-Fa-f]"

# Ordered by descending confidence: when valid matches overlap, the format listed first takes priority.
PII_FORMATS = (
    PiiFormat(
        "email", r"\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,}", _replace_email
    ),
    PiiFormat(
        "iban",
        rf"[A-Za-z]{{2}}[0-9]{{2}}(?: ?[A-Za-z0-9]{{1,4}}+){{3,8}}{_END}",
        _replace_iban,
        overshoots=True,
    ),
    PiiFormat(
        "phone",
        rf"\+(?=(?:[ ./()-]*[0-9]){{8}})[1-9][0-9]*+(?:[ .-]?\([0-9]++\)[ .-]?[0-9]++)?{_TRAILING_GROUPS_PATTERN}",
        _replace_prefixed_phone,
        overshoots=True,
    ),
    PiiFormat(
        "card", f"(?={_CARD_ISSUER_PATTERN}){_CARD_PATTERN}", _replace_card_number
    ),
    PiiFormat("ssn", rf"[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_END}", _replace_ssn),
    PiiFormat(
        "ip",
        rf"(?=[A-Fa-f:]{{0,38}}[0-9]){_HEX_DIGIT_PATTERN}{{4}}(?:::?{_HEX_DIGIT_PATTERN}{{1,4}}){{1,7}}{_END}",
        _replace_ipv6_address,
    ),
    PiiFormat(
        "ip", rf"{_START}(?:[0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}{_END}", _replace_ip_address
    ),
    PiiFormat(
        "date",
        rf"{_START}(?:{_YEAR}[/-]{_NUMBER}[/-]{_NUMBER}|{_NUMBER}[./-]{_NUMBER}[./-]{_YEAR}"
        rf"|{_NUMBER} {_MONTH} {_YEAR}|{_MONTH} {_NUMBER}, {_YEAR})(?:(?=T[0-9])|{_END})",
        _replace_date,
    ),
    # Match a card with an unknown issuer only if it is not the continuation of another number.
    PiiFormat("card", f"(?<![0-9][-/:]){_CARD_PATTERN}", _replace_card_number),
    PiiFormat(
        "phone",
        rf"{_START}(?:1[.-])?(?:\([0-9]{{3}}\) ?|[1-9][0-9]{{2}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}{_END}",
        _replace_nanp_phone,
    ),
    PiiFormat(
        "phone",
        rf"{_START}(?:\(0[1-9][0-9]{{0,4}}\) ?|0[1-9][0-9]{{0,4}}[ ./-])[0-9]++{_TRAILING_GROUPS_PATTERN}",
        _replace_prefixed_phone,
        overshoots=True,
    ),
)


# Document pseudonymisation

_PII_PATTERNS = [re.compile(pii_format.pattern) for pii_format in PII_FORMATS]
_CANDIDATE_START_PATTERN = re.compile(
    rf"(?<!\w)(?={'|'.join(pii_format.pattern for pii_format in PII_FORMATS)})"
)

# Every format contains one of these characters, so texts without them need not be sent from the JVM to Python.
_PII_PREFILTER_PATTERN = "[0-9@]"

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def _find_pii_matches(
    text: str, substitution: SubstitutionCipher
) -> Iterator[tuple[int, int, int, str]]:
    """Yield ``(priority, start, end, pseudonym)`` for every valid match, including overlapping ones."""
    for start in (
        candidate.start() for candidate in _CANDIDATE_START_PATTERN.finditer(text)
    ):
        for priority, (pii_format, pattern) in enumerate(
            zip(PII_FORMATS, _PII_PATTERNS)
        ):
            if (match := pattern.match(text, start)) and (
                pseudonym := pii_format.replace(match[0], substitution)
            ):
                end = start + len(pseudonym) if pii_format.overshoots else match.end()
                if pseudonym != text[start:end]:
                    yield priority, start, end, pseudonym


def replace_pii(
    text: str, substitution: SubstitutionCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with valid PII replaced, and the ``(kind, start, end)`` span of each value in the input."""
    replacements = []
    is_covered = bytearray(len(text))
    for priority, start, end, pseudonym in sorted(
        _find_pii_matches(text, substitution)
    ):
        if not any(is_covered[start:end]):
            is_covered[start:end] = [True] * (end - start)
            replacements.append((start, end, PII_FORMATS[priority].kind, pseudonym))
    replacements.sort()
    parts, offset = [], 0
    for start, end, _, pseudonym in replacements:
        parts += [text[offset:start], pseudonym]
        offset = end
    return "".join([*parts, text[offset:]]), [
        (kind, start, end) for start, end, kind, _ in replacements
    ]


def pseudonymise(
    docs_df: DataFrame,
    key: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    restore: bool = False,
) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text`` and the replaced ``spans`` for each row, without a shuffle.

    Card numbers, IBANs, social security numbers, phone numbers, IP addresses, dates from 1900 to 2099 and email
    local parts in any script are validated and permuted within their format, and check digits are recomputed.
    The mapping is one-to-one and consistent across documents, regardless of punctuation. Card issuer prefixes,
    country codes and email domains are preserved. Each span has ``kind``, ``start`` and ``end``, with offsets in
    code points of the input text. Set ``restore`` and pass the same key to reverse the replacement.

    Two cases are ambiguous. Five groups of four digits may contain two valid card numbers, in which case the first
    is used. A phone number written in short groups that is shorter than is typical for its country consumes a
    following number as its last group. In these cases a value may get inconsistent pseudonyms or not be restored.

    Null and empty texts are unchanged, and long texts are scanned in full. Rows are processed independently,
    regardless of ID. Invalid UTF-8 bytes become replacement characters. Other columns are ignored, and empty
    input produces empty output.
    """
    if not key:
        raise ValueError("the key must not be empty")
    substitution = SubstitutionCipher(key, -1 if restore else 1)

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def replace_pii_udf(texts: pa.Array) -> pa.Array:
        results = [replace_pii(text.as_py() or "", substitution) for text in texts]
        return pa.array(
            [(text if spans else None, spans) for text, spans in results], _RESULT_TYPE
        )

    texts_df = docs_df.select(
        F.col(id_col).alias("doc_id"),
        F.make_valid_utf8(F.col(text_col).cast("string")).alias("text"),
    )
    replaced_df = texts_df.withColumn(
        "new",
        replace_pii_udf(
            F.when(F.col("text").rlike(_PII_PREFILTER_PATTERN), F.col("text"))
        ),
    )
    return replaced_df.select(
        "doc_id", F.coalesce("new.text", "text").alias("text"), "new.spans"
    )


def personal_data_pseudonyms(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pseudonymise the PII in each document, using the key from the ``SECRET_CONF_KEY`` session config."""
    key = spark.conf.get(SECRET_CONF_KEY, None)
    if key is None and output_dir is not None:
        raise ValueError(
            f"set {SECRET_CONF_KEY}: pseudonyms under the public trial key are not written"
        )
    if key is None:
        warnings.warn(
            f"{SECRET_CONF_KEY} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
        key = _DEMO_KEY
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    formatted_spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    pseudonymised_df = pseudonymise(docs_df, key.encode()).select(
        "doc_id",
        "text",
        F.size("spans").cast("long").alias("n_replaced"),
        F.array_join(formatted_spans, ",").alias("spans"),
    )
    if output_dir is None:
        return pseudonymised_df
    pseudonymised_df.write.parquet(f"{output_dir}/pseudonymised_texts")
    return spark.read.parquet(f"{output_dir}/pseudonymised_texts")
