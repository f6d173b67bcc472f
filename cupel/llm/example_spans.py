"""Synthetic sentences with labelled PII spans and hard negatives, used to train the default span model.

All values are randomly generated; no real personal data is used.
"""

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from cupel.sources.tables import create_local_df

SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Template placeholders: # = digit, N = digit 2-9, L = Luhn check digit, O = 0-255, B = 256-999, H = hex digit,
# W = word, Y = year, M = 01-12. Card templates without L simulate mistyped numbers.
PII_TEMPLATES = {
    "email": "W@W.com|W.W@W.org|W.##@W#.W.net|W_W@W.de|Wé@W.fr|Wö.W@Wü.de|W @ W.com|W [at] W [dot] com|W.W[at]W.org"
    "|W (at) W (dot) net|W(at)W.de",
    "ip": "O.O.O.O|O.O.O.O|O[.]O[.]O[.]O|O.O.O[.]O|2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH|2HHH:HHH:H:HH:HHHH:H:HHH:HH"
    "|2HHH:HHH::HHHH:H|fe80::HHHH:HHHH:HHH:HHHH",
    "card": "4##############L|5##############L|4### #### #### ###L|5###-####-####-###L|4###.####.####.###L"
    "|37############L|37## ###### ####L|36##-######-###L|4###############|################|#### #### #### ####",
    "phone": "+1 (###) ###-####|+1-N##-###-####|+## ## #### ####|+## # ## ## ## ##|+###########|(N##) ###-####"
    "|N##-###-####|N##.###.####|1-N##-###-####|0N## ######|0N#/#######|0N ## ## ## ##|0N# #### ####",
}
PII_PREFIXES = {
    "email": "mail|contact|write to",
    "ip": "ip|client|host:",
    "card": "card|visa|paid with|card number",
    "phone": "call|tel.|phone:|fax|mobile",
}

# Hard negatives that are never PII, and ambiguous templates whose label depends on the prefix.
NON_PII_TEMPLATES = (
    "Y-M-M|M.M.Y|M/M/Y|Y-Y|Y - Y|Y-M-M M:M:M|M:M:M|#.########|##.#####|N######|N#######|N########|1#########"
    "|1############|978##########|978-#-##-######-#|N ### ###|N## ### ###|N.###.###|N#.###.###.B|O.B.O.B|#.#.#.#.#.#.#"
    "|# # # # # # # #|N# N# N# N#|Y Y Y Y|#####-####|W@#.#.#|W @ #.##|HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH"
    "|HHHa#########bHHHHHHH|HHc################dHH|#############eHHHHH|HHHHf##########|HHHHf################"
    "|0#########aHHH|W/########/W|N######### bytes|N####### views|$N######"
)
AMBIGUOUS_TEMPLATES = {
    "card": "################",
    "phone": "N#########|N##-####|N##-###-####",
    "ip": "#.#.##.#",
}
NON_PII_PREFIXES = (
    "order|invoice no.|ref|tracking number|version|build|serial|id:|isbn|item|ticket"
)


def generate_example_sentences(
    spark: SparkSession, count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with labelled PII ``spans``."""
    rng = Random(seed)
    return create_local_df(
        spark, (_generate_sentence(rng) for _ in range(count)), SCHEMA
    )


def _generate_sentence(rng: Random) -> tuple[str, list[dict]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind, prefix, template = _sample_mention(rng)
        text += "".join(
            _generate_word(rng) + rng.choice([" ", " ", ", ", ".\n"])
            for _ in range(rng.randint(0, 6))
        )
        text += f"{prefix} " * bool(prefix)
        value = _fill_template(template, rng)
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + rng.choice([" ", " ", " ", ". ", ", ", "! ", "\n"])
    return text.rstrip() if rng.random() < 0.2 else text + _generate_word(rng), spans


def _sample_mention(rng: Random) -> tuple[str | None, str, str]:
    """Sample a ``(kind, prefix, template)`` tuple. The kind is None for a hard negative."""

    def choose(choices: str) -> str:
        return rng.choice(choices.split("|"))

    draw = rng.random()
    if draw < 0.45:
        kind = rng.choice(list(PII_TEMPLATES))
        return (
            kind,
            choose(PII_PREFIXES[kind]) * (rng.random() < 0.3),
            choose(PII_TEMPLATES[kind]),
        )
    if draw < 0.85:
        return (
            None,
            choose(NON_PII_PREFIXES) * (rng.random() < 0.2),
            choose(NON_PII_TEMPLATES),
        )
    kind = rng.choice(list(AMBIGUOUS_TEMPLATES))
    if draw < 0.91:
        return kind, choose(PII_PREFIXES[kind]), choose(AMBIGUOUS_TEMPLATES[kind])
    return None, choose(NON_PII_PREFIXES), choose(AMBIGUOUS_TEMPLATES[kind])


def _fill_template(template: str, rng: Random) -> str:
    ranges = {
        "#": (0, 9),
        "N": (2, 9),
        "O": (0, 255),
        "B": (256, 999),
        "Y": (1950, 2039),
        "M": (1, 12),
        "H": (0, 15),
    }
    value = ""
    for symbol in template:
        if symbol in ranges:
            value += format(
                rng.randint(*ranges[symbol]), {"M": "02d", "H": "x"}.get(symbol, "d")
            )
        elif symbol == "L":
            digits = [int(char) for char in reversed(value) if char.isdigit()]
            value += str(
                -sum(
                    sum(divmod(digit * (2 - i % 2), 10))
                    for i, digit in enumerate(digits)
                )
                % 10
            )
        else:
            value += _generate_word(rng) if symbol == "W" else symbol
    return value


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))
