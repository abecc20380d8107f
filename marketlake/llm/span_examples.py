"""Synthetic sentences with labelled PII, for training a span model without annotated data.

All values are randomly generated and are not taken from real people. About half are hard negatives,
such as versions, dates and order numbers, so that the model learns not to flag them.
"""

import string
from random import Random

from marketlake.llm.semi_markov import Example, Span

# Every generated entity contains one of: a digit, a literal or obfuscated at sign, a title before a
# name, an API key prefix followed by letters, or the first letter of an assigned password.
ANCHOR_PATTERN = (
    r"[0-9@]|\[[aA][tT]\]|\([aA][tT]\)|Mrs?\b|Ms\b|Dr\b|Prof\b"
    r"|\b(?:AKIA|ghp_|sk-)[A-Za-z]{16}"
    r"""|(?i:password|passwd|pwd)(?:=| ?[:=] ?["'])[A-Za-z]"""
)

# Value templates for each entity kind, and the context keywords that may precede a value. In a
# template, "#" is a digit, "^" an uppercase letter, "~" an uppercase letter or digit and "`" a
# hexadecimal digit. See `_TemplateFiller` for the placeholders in braces.
_VALUE_TEMPLATES = {
    "email": [
        "{word}@{word}.{tld}",
        "{word}.{word}@{word}.{word}.{tld}",
        "{word}.##@{word}#.{word}.{tld}",
        "{word}_{word}##@{word}-{word}.{tld}",
        "{word} [at] {word} [dot] {tld}",
        "{word}.{word} [at] {word}.{tld}",
        "{word}(at){word}.{tld}",
    ],
    "ip": ["{octet}.{octet}.{octet}.{octet}", "2001:db8:````:````:````:````:````:````"],
    "card": ["{card}", "{spaced_card}", "{dashed_card}"],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ],
    "ssn": ["###-##-####"],
    "iban": [
        "^^####################",
        "^^## #### #### #### #### ##",
        "^^## ^^^^ #### #### #### ##",
    ],
    "name": ["{title} {Word}", "{title} {Word} {Word}"],
    "secret": [
        *("AKIA~~~~~~~~~~~~~~~~", "ghp_{key}", "sk-{key}"),
        *("AKIA^^^^^^^^^^^^^^^^", "ghp_{letters}", "sk-{letters}"),
    ],
}
_CONTEXT_KEYWORDS = {
    "email": ["Email:", "mail", "contact", "write to"],
    "ip": ["IP", "from", "host:", "address"],
    "card": ["card", "Visa", "paid with"],
    "phone": ["Tel:", "phone", "call", "Fax:"],
    "ssn": ["SSN", "SSN:", "security number"],
    "iban": ["IBAN", "IBAN:", "account"],
    "name": ["Dear", "by", "with"],
    "secret": ["key", "use"],
}
_TITLES = ["Mr", "Mrs", "Ms", "Dr", "Prof"]
# An unprefixed key or digest is labelled as a secret only when assigned to one of these names.
_PASSWORD_KEYS = ["password", "passwd", "pwd"]
_SECRET_KEYS = [*_PASSWORD_KEYS, "token", "secret", "api_key", "apikey", "access_token"]
# A plain word is labelled as a password only when the syntax rules out prose or a variable name.
_LITERAL_ASSIGNMENTS = ["=*", '="*"', ' = "*"', " = '*'", ': "*"']
_ASSIGNMENTS = [*_LITERAL_ASSIGNMENTS, " = *", ": *"]
_HARD_NEGATIVES = [
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "########",
        "#.#",
        "##.##",
        "#,###",
        "#,###,###.##",
    ),
    *(
        "version #",
        "Version #.#",
        "v#.##.#",
        "#.#.#",
        "^^ ^^-^^ #.#",
        "^^^-####",
        "{word}#",
    ),
    *(
        "20##-0#-##",
        "##/##/20##",
        "##.##.20##",
        "##:##",
        "##:##:##",
        "19##-20##",
        "(19##)",
        "[##]",
    ),
    *(
        "$##.##",
        "##%",
        "###-###",
        "# + # = ##",
        "+##",
        "+#.#%",
        "## ### ## ####",
        "### ## # ###",
    ),
    *(
        "ISBN 978-#-###-#####-#",
        "order ##########",
        "{no_card}",
        "{spaced_no_card}",
        "id=#####",
    ),
    *("9##.{octet}.{octet}.{octet}", "{octet}.{octet}.3##.{octet}", "#.#.#.#.#"),
    *("@{word}", "# @ $#", "##th"),
    *(
        "commit {digest}",
        "{digest}",
        "{word}={digest}",
        '{word} = "{digest}"',
        "{word} = ##",
    ),
    *(
        "{title}",
        "{title} {word}",
        "{Word} {title}",
        "{word}: {digest}",
        "{word} = '{digest}'",
    ),
    "````````-````-````-````-````````````",
    "https://{word}.{tld}/{word}/#####?page=#",
]
_COMMON_WORDS = (
    "the of and to in is for on at by with a no de la el der und le et".split()
)
_SUFFIXES = [
    "",
    "",
    "",
    "",
    "",
    "",
    "",
    ".",
    ".",
    ",",
    ",",
    ";",
    ":",
    "!!",
    "?",
    " |",
    " -",
    "***",
]


def generate_synthetic_examples(count: int = 4_000, seed: int = 0) -> list[Example]:
    """Generate short lines with one to three values among random words, deterministic per seed."""
    rng = Random(seed)
    return [_generate_example(rng, _TemplateFiller(rng)) for _ in range(count)]


def passes_luhn(digits: str) -> bool:
    """Return whether a string of digits has a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


class _TemplateFiller:
    """Fills template placeholders with random values."""

    _ALPHABETS = {
        "#": string.digits,
        "^": string.ascii_uppercase,
        "~": string.ascii_uppercase + string.digits,
        "`": "0123456789abcdef",
    }

    def __init__(self, rng: Random) -> None:
        self._random = rng

    def fill(self, template: str) -> str:
        chars = (
            self._random.choice(self._ALPHABETS.get(char, char)) for char in template
        )
        return "".join(chars).format_map(self)

    def __getitem__(self, name: str) -> str:
        rng = self._random
        match name.split("_", 1):
            case ["word"]:
                return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            case ["Word"]:
                return self["word"].title()
            case ["tld"]:
                return rng.choice(["com", "org", "net", "de"])
            case ["title"]:
                return rng.choice(_TITLES) + rng.choice(["", ".", "."])
            case ["octet"]:
                return str(rng.randrange(256))
            case ["digest"]:
                return self.fill("`" * rng.choice([7, 11, 17, 31, 39, 63]) + "#")
            case ["letters"]:
                return "".join(rng.choices(string.ascii_letters, k=rng.randint(16, 40)))
            case ["key"]:
                chars = rng.choices(
                    string.ascii_letters + string.digits, k=rng.randint(8, 40)
                )
                return "".join(chars) + self.fill("#")
            case [("spaced" | "dashed") as style, base_name]:
                digits = self[base_name]
                groups = (
                    digits[start : start + 4] for start in range(0, len(digits), 4)
                )
                return (" " if style == "spaced" else "-").join(groups)
        payload = self.fill("#" * rng.choice([14, 15, 15, 15]))
        candidates = (payload + digit for digit in string.digits)
        return rng.choice(
            [number for number in candidates if passes_luhn(number) == (name == "card")]
        )


def _generate_example(rng: Random, filler: _TemplateFiller) -> Example:
    def generate_words(max_words: int) -> str:
        words = []
        for _ in range(rng.randint(0, max_words)):
            word = rng.choice(
                [filler["word"], filler["word"], rng.choice(_COMMON_WORDS)]
            )
            words.append(
                (word.title() if rng.random() < 0.1 else word) + rng.choice(_SUFFIXES)
            )
        return "".join(f"{word} " for word in words)

    # Record-style examples have adjacent values, so only their formats mark the span boundaries.
    text = ""
    spans = []
    is_record = rng.random() < 0.15
    for _ in range(3 if is_record else rng.choice([1, 1, 2, 3])):
        prefix, kind, value, suffix = _generate_value(rng, filler)
        text += generate_words(0 if is_record else 3) + prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += f"{value}{suffix}{'' if is_record else rng.choice(_SUFFIXES)} "
    text += generate_words(3)
    use_uppercase = rng.random() < 0.05 and all(span.kind != "name" for span in spans)
    return Example(text.upper() if use_uppercase else text, spans)


def _generate_value(
    rng: Random, filler: _TemplateFiller
) -> tuple[str, str | None, str, str]:
    """Return a random (prefix, kind, value, suffix). The kind is ``None`` for hard negatives."""
    sample = rng.random()
    if sample < 0.45:
        return "", None, filler.fill(rng.choice(_HARD_NEGATIVES)), ""
    if sample < 0.55:
        prefix, suffix = rng.choice(_ASSIGNMENTS).split("*")
        value = filler[rng.choice(["key", "digest"])]
        return rng.choice(_SECRET_KEYS) + prefix, "secret", value, suffix
    if sample < 0.6:
        prefix, suffix = rng.choice(_LITERAL_ASSIGNMENTS).split("*")
        value = filler.fill(
            rng.choice(["{word}", "{word}{word}", "{Word}{word}", "{letters}"])
        )
        return rng.choice(_PASSWORD_KEYS) + prefix, "secret", value, suffix
    kind = rng.choice(
        [
            kind
            for kind, templates in _VALUE_TEMPLATES.items()
            for _ in range(len(templates) + 2)
        ]
    )
    keyword = f"{rng.choice(_CONTEXT_KEYWORDS[kind])} " if rng.random() < 0.3 else ""
    return keyword, kind, filler.fill(rng.choice(_VALUE_TEMPLATES[kind])), ""
