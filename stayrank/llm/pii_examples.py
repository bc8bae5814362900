"""Generate annotated sentences for training the PII model when real annotations cannot be retained.

All data is synthetic: random values in common formats, mixed with filler words and similar-looking
non-PII numbers. In a format template, # is a digit, % a digit from 1 to 9, ~ a hexadecimal digit,
^ an uppercase letter or digit, * a letter or digit, & a word and § a capitalised word.
"""

import random
import string
from collections.abc import Iterator

from stayrank.llm.pii_patterns import Span, extract_digits, is_card_number
from stayrank.llm.pii_segments import TITLES, iban_remainder

_ALPHABETS = {
    "#": string.digits,
    "%": "123456789",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

_FORMATS = {
    "email": (
        "&@&.com|&.&@&.org|&##@&.&.net|&.##@&#.&.com|&_&@&-&.de|&+&@&.co.uk|&-&.#@&.io"
        "|& [at] & [dot] com|&.&(at)&.org|§.§@&.com"
    ),
    "card": "################|#### #### #### ####|####-####-####-####|#### ###### #####|###############",
    "phone": (
        "+1 (%##) ###-####|+1-%##-###-####|+%# ## #### ####|+%# % ## ## ## ##|+%##########|+%# (0)%# #######"
        "|+%# ### ### ###|(%##) ###-####|%##-###-####|%##.###.####|0%# #### ####|0% ## ## ## ##"
    ),
    "ssn": "%##-##-####",
    "iban": "DE00 #### #### #### #### ##|GB00 ^^^^ #### #### #### ##|FR00#######################|NL00^^^^##########",
    "secret": "|".join(
        [
            "~" * 32,
            "~" * 40,
            "~" * 64,
            "#" + "*" * 23,
            "*" * 39 + "#",
            "&_#" + "*" * 30,
            "&-#" + "*" * 40,
        ]
    ),
    "password": "&#|§##|&####|§#!&|&_§##|****#***|§#$&#",
    "device": "~~:~~:~~:~~:~~:~#",
    "birth_date": "19##-0%-1#|1#/0%/19##|0%/2#/200#|1#.0%.19##|% § 19##|§ 1#, 19##",
    "name": "|".join(
        f"{title} {name}" for title in TITLES for name in ("§", "§ §", "§ §-§")
    ),
    "address": (
        "%## § Street|%# § § Road|%### § Avenue|% § Lane|%#b § Drive|%## § St|%### § § Ave"
        "|%# rue § §|%, avenue de la §|§straße %#|§gasse %a|Calle § %#|Avenida § §, %##"
    ),
}

# Context words that commonly precede each kind of PII.
_CUES = {
    "email": ("email:", "contact", "write to", "mailto:", "from:"),
    "ip": ("IP", "host", "address:", "from", "server"),
    "card": ("card", "credit card:", "visa", "card number"),
    "phone": ("phone:", "call", "tel.", "mobile", "fax:"),
    "ssn": ("SSN", "social security:", "ssn:"),
    "iban": ("IBAN", "account", "iban:"),
    "secret": (
        "token =",
        "api_key =",
        "secret:",
        "password =",
        "Bearer",
        "key:",
        "token:",
        "apikey =",
    ),
    "password": (
        "password:",
        "password =",
        "passwd:",
        "pwd =",
        "password is",
        "Passwort:",
    ),
    "device": ("MAC", "ether", "device"),
    "birth_date": (
        "born",
        "born on",
        "DOB:",
        "date of birth:",
        "birthday",
        "geboren am",
        "née le",
    ),
    "name": ("Dear", "by", "with", "signed:"),
    "address": ("at", "address:", "lives at", "ship to"),
}

# Without a cue, these are indistinguishable from ordinary checksums, product codes or dates.
_CUE_REQUIRED_KINDS = ("secret", "password", "birth_date")

# Capitalisation is the only signal for where these spans end.
_CAPITALISED_KINDS = ("name", "address")

# Hard negatives: dates, times, versions, amounts, table rows, references and checksums.
_NON_PII_FORMATS = (
    "20##-0%-1#|1#/0%/20##|1#.0%.19##|1#:3#|1#:2#:4#|19##|20##-20##|(c) 20##|%|%#|%##|%###|%#####|%.|%.#.|%.#|v%.#.##"
    "|%.#.#|version %.#.####.#|%##.9##.%#.8##|%#.##|$%,###.##|%,###,###|% ### ###|%# %# %# %# %#|%## %## %###"
    "|%### %### %###|%-%#|+%#|+%.#|[%#]|(%###)|%#th|%#x%#|&#|&-%.#|&_##.txt|@&|&@|%#@%.##|page %##-%##|order %#########"
    "|id %###########|ISBN 978-#-###-#####-#|0.############|################|tracking ####################|&%#&"
    "|https://&.com/&/%###?&=%|~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~|%.#.#.#.#|~~~~~~~"
    "|% § 19##|§ 1#, 20##|on 19##-0%-1#|am 1#.0%.19##|le % § 19##|date: 1#/0%/19##|§ %#|%# § §|20## § §|§ § %|§##"
    "|%## %## %## %## %## %## %##|%## %# %## %## % %## %# %##|%# %## %## %# %## %## %##"
    "|is &##|§ §, version %|under ^^ ^^-^^ %.#|§ %.#|1#:2#:3#:4#"
    f"|commit {'~' * 40}|sha256 {'~' * 64}|md5: {'~' * 32}|{'~' * 40}|checksum = \"{'~' * 40}\""
).split("|")

_FILLER_WORDS = (
    "the of and to in a is for on with at by or our your was de la der und".split()
)
_WRAPPERS = [("", "")] * 8 + [
    ("", "."),
    ("", ","),
    ("", ";"),
    ("(", ")"),
    ("<", ">"),
    ('"', '"'),
    ("'", "'"),
]


class _SentenceGenerator(random.Random):
    def word(self) -> str:
        letters = "aeioubcdfghlmnprstw" * 4 + "éüñ"
        return "".join(self.choices(letters, k=self.randint(2, 10)))

    def filled(self, template: str) -> str:
        generators = {"&": self.word, "§": lambda: self.word().capitalize()}
        return "".join(
            (
                generators[char]()
                if char in generators
                else self.choice(_ALPHABETS.get(char, char))
            )
            for char in template
        )

    def filler(self) -> str:
        words = (
            (
                self.choice(_FILLER_WORDS)
                if self.random() < 0.4
                else self.filled(self.choice("&&&&§"))
            )
            for _ in range(self.choice([0, 1, 2, 3, 3]))
        )
        return "".join(
            word
            + self.choice(["", "", "", "", "", ",", ".", self.noise()])
            + self.space()
            for word in words
        )

    def space(self) -> str:
        return self.choice([" "] * 14 + ["\n", " | "])

    def noise(self) -> str:
        return self.choice("!#$%&*?") * self.randint(1, 3)

    def value(self, kind: str) -> str:
        if kind == "ip":
            if self.random() < 0.6:
                return ".".join(
                    str(self.randrange(self.choice([10, 256, 256]))) for _ in range(4)
                )
            groups = [f"{self.randrange(16 ** self.randint(1, 4)):x}" for _ in range(7)]
            return self.choice(
                [
                    "2001:" + ":".join(groups),
                    f"2001:db8::{groups[0]}:{groups[1]}",
                    f"fe80::{groups[0]}",
                ]
            )
        value = self.filled(self.choice(_FORMATS[kind].split("|")))
        if kind == "card":
            return next(
                number
                for digit in string.digits
                if is_card_number(extract_digits(number := value[:-1] + digit))
            )
        if kind == "iban":
            return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        return value

    def harmless(self) -> str:
        while is_card_number(
            extract_digits(value := self.filled(self.choice(_NON_PII_FORMATS)))
        ):
            pass
        return value

    def sentence(self) -> tuple[str, list[Span]]:
        text, spans = self.filler(), []
        for _ in range(self.randint(1, 3)):
            kind = self.choice(list(_CUES)) if self.random() < 0.5 else None
            prefix, suffix = self.choice(
                [('"', '"'), ("'", "'"), ("", "")] if kind == "secret" else _WRAPPERS
            )
            if kind in _CUE_REQUIRED_KINDS or (kind and self.random() < 0.35):
                cue = self.choice(_CUES[kind]) + " "
                text += cue.replace(" = ", "=") if self.random() < 0.3 else cue
            value = self.value(kind) if kind else self.harmless()
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += (
                prefix + value + suffix + (self.noise() if self.random() < 0.15 else "")
            )
            if kind in _CAPITALISED_KINDS and not suffix:
                text += " " + self.choice(_FILLER_WORDS)
            text += self.space() + self.filler()
        use_uppercase = self.random() < 0.1 and not any(
            span.kind in _CAPITALISED_KINDS for span in spans
        )
        return text.upper() if use_uppercase else text, spans


def generate_synthetic_sentences(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Generate ``count`` sentences with their ground-truth spans, deterministically for a given seed."""
    generator = _SentenceGenerator(seed)
    return (generator.sentence() for _ in range(count))
