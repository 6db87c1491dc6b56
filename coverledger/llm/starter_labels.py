"""A small synthetic labelled dataset to bootstrap the PII tagger until a team has labelled text of its own.

All rows are generated from the templates below, where ``#`` is a digit, ``^`` a hexadecimal digit, ``*`` a letter or digit,
``&`` an uppercase letter or digit, ``§`` an uppercase letter, ``~`` a word, ``!`` a capitalised word and ``?`` a number below 256.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_STREET_SUFFIXES = ("Street", "Avenue", "Ave", "Road", "Lane", "Boulevard")
# Maps each PII kind to its value templates and context phrases.
_PII_TEMPLATES = {
    "email": (
        ("~@~.com", "~.~@~.org", "~.##@~#.~.com", "~_~@~.net", "~(at)~.org"),
        ("{}", "{}", "email: {}", "write to {}", "<{}>"),
    ),
    "ip": (
        (
            "?.?.?.?",
            "?.?.?.?",
            "2001:db8:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
            "fe80::^^^:^^^^:^^^^:^^^^",
        ),
        ("{}", "{}", "IP {}", "from host {}"),
    ),
    "card": (
        (
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ),
        ("{}", "{}", "{}", "card number {}", "paid with {}"),
    ),
    "phone": (
        (
            "+# (###) ###-####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+## ### ### ####",
            "0### ### ###",
        ),
        ("{}", "{}", "{}", "call {}", "phone: {}", "Tel. {}"),
    ),
    "iban": (
        (
            "§§## #### #### #### #### ##",
            "§§## §§§§ #### #### #### ##",
            "§§" + "#" * 20,
            "§§##§§§§" + "#" * 14,
        ),
        ("{}", "IBAN {}", "IBAN: {}", "account {}"),
    ),
    "birth_date": (
        ("##/##/19##", "19##-##-##", "##.##.19##"),
        ("born {}", "born on {}", "date of birth: {}", "DOB {}", "geboren am {}"),
    ),
    "ssn": (("###-##-####",), ("{}", "SSN {}", "social security number {}")),
    "secret": (
        ("^" * 32, "^" * 40, "^" * 64, "*" * 20, "*" * 36, "~_" + "*" * 24),
        (
            'token = "{}"',
            "api_key={}",
            "password: {}",
            "secret = '{}'",
            "Authorization: Bearer {}",
        ),
    ),
    "key": (
        ("AKIA" + "&" * 16, "sk_" + "*" * 32, "ghp_" + "*" * 36),
        ("{}", "{}", "access key {}"),
    ),
    "name": (
        ("! !", "! !", "! !", "! ! !", "!", "!", "! §. !", "! !-!", "!-! !", "! O'!"),
        (
            *(
                f"{title} {{}}"
                for title in "Mr. Mr Mrs. Ms Ms. Dr. Dr Prof. Herr Frau Madame Monsieur Señor".split()
            ),
            *(
                "Dear {},",
                "my name is {}",
                "Name: {}",
                "Contact: {}",
                "regards, {}",
                "Sincerely, {}",
            ),
        ),
    ),
    "address": (
        (
            *(
                f"{prefix} {suffix}"
                for prefix in ("? !", "#### !", "?§ !", "# ! !")
                for suffix in _STREET_SUFFIXES
            ),
            *("? rue !", "? rue de !", "Calle ! ?", "Avenida ! ?"),
        ),
        ("{}", "{}", "lives at {}", "address: {}"),
    ),
}
# Hard negatives that resemble PII: numbers, codes, headlines, and cue words in other contexts.
_NON_PII_TEMPLATES = (
    (
        "####-##-##",
        "##/##/####",
        "##:##",
        "in ####",
        "#.#",
        "version #.#.##",
        "$##.##",
        "#,###,###",
        "##%",
        "?",
    ),
    (
        "page ###",
        "order #######",
        "ISBN ###-#-##-######-#",
        "####-####",
        "## ## ##",
        "https://~.com/~/####",
    ),
    (
        "(#)",
        "(#)(#)",
        "(?, ?)",
        "(19##)",
        "[#]",
        "# # #",
        "# # ? ? ####",
        "#### #####",
        "~(#)",
        "(#) == #",
    ),
    (
        "on 19##-##-##",
        "on ##/##/19##",
        "date: ##.##.19##",
        "am ##.##.19##",
        "19##-##-##",
        "§§##",
        "§§§§ ####",
        "§. !",
    ),
    (
        "commit " + "^" * 40,
        "checksum " + "^" * 32,
        "~~~~",
        "~~~~~~",
        "~.~",
        "!.!",
        "~~.~~",
        "~-~-~",
        "~.~.~",
        "@~",
    ),
    (
        "!.~",
        "!-~",
        "~'~",
        "!'~",
        "~/~",
        "!!",
        "~!!",
        "~_~",
        "!~.~",
        "~-!",
        "!:~",
        "~#",
        "!##",
    ),
    (
        "! !",
        "! ! !",
        "the ! ! of !",
        "## ! !",
        "! ! ! ! !",
        "! ! ! ! ! ! ! !",
        "! ! ! ! ! ! ! ! ! ! ! ! ! ! ! !",
    ),
    (
        "it is !",
        "to !",
        "at !",
        "with !",
        "from !",
        'name = "~"',
        "call ~",
        "the road",
        "dear ~",
        "a token of ~",
    ),
)
_COMMON_WORDS = (
    "a",
    "and",
    "at",
    "de",
    "der",
    "from",
    "in",
    "is",
    "la",
    "my",
    "of",
    "the",
    "to",
    "with",
)
_PUNCTUATION = (".", ".", ".", ",", ",", ",", ":", ";", "!", "?", " -", " |", "...")


def generate_seed_labels(
    spark: SparkSession, num_lines: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate ``num_lines`` short lines of ``text`` with their PII ``spans``. About half are negative examples."""
    return spark.createDataFrame(
        pa.Table.from_pylist(generate_synthetic_lines(num_lines, seed))
    )


def generate_synthetic_lines(num_lines: int, seed: int) -> list[dict]:
    """Generate the rows for :func:`generate_seed_labels`."""
    rng = random.Random(seed)
    rows = []
    for _ in range(num_lines):
        text = _generate_filler(rng, opens_sentence=True)
        spans = []
        random_value = rng.random()
        if random_value < 0.1:
            text += " ".join(
                [rng.choice((str.lower, str.title))(_sample_word(rng))]
                * rng.randint(2, 12)
            )
        elif random_value < 0.5:
            text += _fill_template(rng.choice(rng.choice(_NON_PII_TEMPLATES)), rng)
        else:
            for kind in rng.choices(list(_PII_TEMPLATES), k=rng.choice((1, 1, 1, 2))):
                templates, phrases = _PII_TEMPLATES[kind]
                (prefix, suffix), value = rng.choice(phrases).split(
                    "{}"
                ), _fill_template(rng.choice(templates), rng)
                text += " " * len(spans) + prefix
                spans.append(
                    {"kind": kind, "start": len(text), "end": len(text) + len(value)}
                )
                text += value + suffix
        punctuation = _sample_punctuation(rng)
        rows.append(
            {
                "text": f"{text}{punctuation} {_generate_filler(rng, opens_sentence=punctuation == '.')}".rstrip(),
                "spans": spans,
            }
        )
    return rows


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))


def _sample_word(rng: random.Random) -> str:
    return rng.choice(_COMMON_WORDS) if rng.random() < 0.5 else _word(rng)


def _sample_punctuation(rng: random.Random) -> str:
    """Sample a word's trailing punctuation: usually none, otherwise a common mark or a run of random symbols."""
    noise = "".join(rng.choices(string.punctuation, k=rng.randint(2, 5)))
    return rng.choices(("", rng.choice(_PUNCTUATION), noise), (14, 5, 1))[0]


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice("0123456789abcdef"),
        "*": lambda: rng.choice(string.ascii_letters + string.digits),
        "&": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "~": lambda: _word(rng),
        "!": lambda: _word(rng).title(),
        "?": lambda: str(rng.randrange(256)),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _generate_filler(rng: random.Random, opens_sentence: bool) -> str:
    """Generate up to four random filler words, each followed by optional punctuation and a space."""
    text = ""
    for _ in range(rng.randint(0, 4)):
        word = _sample_word(rng)
        if opens_sentence or (text and rng.random() < 0.15):
            word = rng.choice((str.title, str.title, str.title, str.upper))(word)
        punctuation = _sample_punctuation(rng)
        text = f"{text}{word}{punctuation} "
        opens_sentence = punctuation in (".", "!", "?")
    return text
