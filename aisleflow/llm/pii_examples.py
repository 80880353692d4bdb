"""A small synthetic training set for the PII tagger, for users without labelled data.

Sentences are generated from templates with random names and digits; no real personal data is used.
"""

import random
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aisleflow.session import create_small_dataframe

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Format placeholders: 9 = digit, A = uppercase letter, W = capitalised word, w = lowercase word.
_PII_FORMATS = {
    "email": [
        "w@w.w",
        "w.w@w.w",
        "w.99@w9.w.w",
        "w_w@w-w.w",
        "W.W@w.w",
        "w [at] w [dot] w",
    ],
    "ip": ["199.199.9.99", "19.9.9.9", "99.199.99.199", "199.99.99.9"],
    "card": [
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
        "999999999999999",
    ],
    "phone": [
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "+9 (999) 999-9999",
        "+99 9999999",
    ],
    "local_phone": [
        "999-9999",
        "09999 999999",
        "099 9999 9999",
        "09 99 99 99 99",
        "9999999999",
    ],
    "ssn": ["999-99-9999"],
    "iban": [
        "AA99999999999999999999",
        "AA99AAAA99999999999999",
        "AA99 9999 9999 9999 9999 99",
    ],
    "person": ["W W"],
    "short_person": ["W", "W W", "W-W"],
    "address": ["99 W Street", "999 W Avenue", "9 W Road", "9999 W Drive", "99 W Lane"],
    "birthdate": ["1999-09-19", "19/09/1999", "19.09.1999"],
}
_NON_PII_FORMATS = [
    *[
        "w",
        "w",
        "w w",
        "w, w",
        "w. W",
        "W",
        "W W",
        "W W W",
        "W. W",
        "AAA",
        "AAAA!! AA!!",
        "w | W",
    ],
    *[
        "9",
        "99",
        "999",
        "9999",
        "9999 9999",
        "99.99",
        "9,999",
        "99%",
        "9.9.9",
        "v9.9",
        "99:99",
    ],
    *[
        "9999-99-99",
        "99/99/9999",
        "99.99.9999",
        "9999-9999",
        "999-999",
        "(9999)",
        "99 W",
        "99 W W",
    ],
    *[
        "999 W W",
        "9999 W W",
        "9 W W",
        "w-w",
        "W-W",
        "w.w",
        "w.w.w",
        "w_w",
        "w9",
        "9w9w99w",
        "W: W",
    ],
    *[
        "w://w.w/w",
        "order 9999999999",
        "9999999999",
        "ISBN 999-9-99-999999-9",
        "version 9.9.9.999",
    ],
    *[
        "at w",
        "at W",
        "is W",
        "on W W",
        "the street",
        "the name w",
        "call w",
        "card w",
        "dear w",
    ],
    *[
        "W, W, W, W, W, W",
        "W. W. W. W. W",
        "W W W W W W",
        "AAA W W W",
        "W, W W",
        "w. W W",
        "W, w",
    ],
]
_ENDINGS = ["", "", "", "", ".", ","]
_TEMPLATES = [
    "{email}",
    "contact: {email}",
    "{ip}",
    "{card}",
    "card {card}",
    "{phone}",
    "call {phone}",
    "Tel: {local_phone}",
    "phone {local_phone}",
    "mobile is {local_phone}",
    "{ssn}",
    "SSN: {ssn}",
    "{iban}",
    "IBAN {iban}",
    "Mr. {short_person}",
    "Dr {short_person}",
    "Dear {short_person},",
    "my name is {person}",
    "Name: {person}",
    "Regards, {person}",
    "{address}",
    "at {address},",
    "born on {birthdate}",
    "born {birthdate}",
    "DOB: {birthdate}",
]


def _fill_format(fmt: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if (symbol := match[0]) in "9A":
            return rng.choice(digits if symbol == "9" else ascii_uppercase)
        word = "".join(rng.choices(ascii_lowercase, k=rng.randint(5, 9)))
        return word.capitalize() if symbol == "W" else word

    return re.sub(r"9|A(?![a-z])|(?<![a-z])[wW](?![a-z])", fill_placeholder, fmt)


def _generate_sentence(rng: random.Random) -> tuple[str, list[dict]]:
    def generate_filler() -> list[str]:
        formats = rng.choices(
            [*_NON_PII_FORMATS, *["w"] * len(_NON_PII_FORMATS)], k=rng.randint(0, 3)
        )
        return [_fill_format(fmt, rng) + rng.choice(_ENDINGS) for fmt in formats]

    if rng.random() < 0.3:
        return " ".join(generate_filler() + generate_filler()), []
    prefix, slot, suffix = re.split("[{}]", rng.choice(_TEMPLATES))
    prefix = " ".join([*generate_filler(), prefix])
    value = _fill_format(rng.choice(_PII_FORMATS[slot]), rng)
    trailing_words = (
        [_fill_format("w", rng), *generate_filler()] if rng.random() < 0.8 else []
    )
    text = " ".join(
        [prefix + value + (suffix or rng.choice(_ENDINGS)), *trailing_words]
    )
    kind = slot.rpartition("_")[2]
    return text, [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]


def generate_labelled_examples(
    spark: SparkSession, rows: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic sentences (``text``) labelled with PII ``spans`` in code point offsets."""
    rng = random.Random(seed)
    sentences = [_generate_sentence(rng) for _ in range(rows)]
    return create_small_dataframe(spark, sentences, StructType.fromDDL(LABELLED_SCHEMA))
