"""How much planted personal data is found, for each kind and each way to disguise it."""

from __future__ import annotations

import random
import re

import pytest

from tidewater.llm import pii

WORDS = "the order was sent to our office near a river and they will answer soon about one or two open bills".split()
NAMES = ("ana", "joe.berg", "m_costa", "post-box", "sales", "kim.hope", "x.y.zola", "desk42")
SITES = ("example.com", "mail.example.org", "shop-one.example.net", "post.example.de")
SPELLED = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
LOOKALIKES = str.maketrans("aeopcxyi", "аеорсхуі")
FULL_WIDTH = str.maketrans({chr(c): chr(c + 0xFEE0) for c in range(0x21, 0x7F)})


def card(rng: random.Random) -> str:
    """A made-up card number with a valid check digit."""
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    number = next(digits + d for d in "0123456789" if pii.passes_luhn(digits + d))
    return rng.choice([number, " ".join(number[i : i + 4] for i in range(0, 16, 4)), "-".join(number[i : i + 4] for i in range(0, 16, 4))])


#: Made-up personal data of each kind.
PLANTED = {
    "email": lambda rng: f"{rng.choice(NAMES)}@{rng.choice(SITES)}",
    "ip": lambda rng: ".".join(str(rng.randrange(256)) for _ in range(4)),
    "card": card,
    "phone": lambda rng: f"+{rng.randrange(1, 99)} {rng.choice(['({})', '{}'])} {{}}-{{}}".format(*[rng.randrange(100, 999) for _ in range(3)]) + str(rng.randrange(10, 99)),
}


def spelled(text: str) -> str:
    """Every digit as a word, with a space between two of them."""
    return re.sub("[0-9]+", lambda run: " ".join(SPELLED[int(c)] for c in run[0]), text)


def written(at: str, dot: str):
    return lambda text: text.replace("@", at).replace(".", dot)


DISGUISES = {
    "plain": (str, "email ip card phone"),
    "letters of another script": (lambda t: t.translate(LOOKALIKES), "email"),
    "full width": (lambda t: t.translate(FULL_WIDTH), "email ip card phone"),
    "round brackets": (written(" (at) ", " (dot) "), "email ip"),
    "square brackets": (written("[at]", "[dot]"), "email ip"),
    "capitals": (written(" AT ", " DOT "), "email"),
    "words": (written(" at ", " dot "), "email"),
    "words in an address": (written("", " dot "), "ip"),
    "sign in brackets": (written("[@]", "[.]"), "email ip"),
    "angle brackets": (written("<at>", "<dot>"), "email ip"),
    "underscores": (written("_at_", "_dot_"), "email"),
    "spelled digits": (spelled, "card phone ip"),
    "spelled digits and dots": (lambda t: spelled(t).replace(".", " dot "), "ip"),
}


def recall(kind: str, disguise, seed: int, texts: int = 200) -> float:
    rng, hits = random.Random(seed), 0
    for _ in range(texts):
        before, after = (" ".join(rng.choices(WORDS, k=rng.randrange(1, 12))) for _ in range(2))
        secret = disguise(PLANTED[kind](rng))
        text = f"{before}: {secret}, {after}"
        start = text.index(secret)
        hits += any(k == kind and s <= start and e >= start + len(secret) for k, s, e in pii.find_spans(text)[1])
    return hits / texts


@pytest.mark.parametrize("name,kind", [(n, k) for n, (_, kinds) in DISGUISES.items() for k in kinds.split()])
def test_nine_in_ten_are_found(name, kind):
    assert recall(kind, DISGUISES[name][0], seed=len(name)) >= 0.9


def test_plain_prose_holds_no_personal_data():
    rng = random.Random(5)
    more = [*WORDS, "at", "dot", "three", "four.", "look", "at", "example", "<b>", "15", "2024-05-01", "(at", "noon)"]
    assert not any(pii.find_spans(" ".join(rng.choices(more, k=60)))[1] for _ in range(500))
