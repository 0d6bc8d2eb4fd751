"""Token ids, decoded texts and counts agree with the tokenizers library; secrets are found where they are."""

from __future__ import annotations

import random
import time

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from churnlens.llm import bpe, token_counts
from churnlens.llm.secrets import KINDS, find_secrets, listed, redact

PARTS = ["a", "in", "th", "er", " ", "  ", "\n", "é", "é", "Σ", "İ", "ß", "'LL", "12", "½", "😀", "漢字", "\x1c", "\x85", "\xa0", " ",
         "<|endoftext|>", "<s>", "▁", "!!", "aaaa", "\x00", "tion", "한", "ᅡ"]


def random_texts() -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(3000)] + ["ab" * 20_000, "a" * 5000]


def test_ids_and_decoded_text_equal_the_library():
    definition = bpe.tokenizer_definition()
    ours, library = bpe.WordBpe(definition), Tokenizer.from_str(definition)
    for text in random_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids
        assert ours.encode_and_decode(text)[1] == ours.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_counts_equal_the_library():
    vocabulary = token_counts.unigram_vocabulary()
    library = Tokenizer(models.Unigram(list(vocabulary), unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    counter = token_counts.UnigramCounter(vocabulary)
    for text in random_texts():
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize(
    ("text", "spans", "redacted"),  # the credentials are made up
    [
        ("Token: abcdefgh, ok", "assign:0:15", "Token: [secret], ok"),
        ("password=short token=token:abcdefg", "", "password=short token=token:abcdefg"),
        ("AKIA0123456789AB AKIA012345678", "access:0:16", "[secret] AKIA012345678"),
        ("é " + "0f" * 16, "hex:2:34", "é [secret]"),
        ('base = "x9Kd0qLm2"\nsigning_credential = base', "named:8:17", 'base = "[secret]"\nsigning_credential = base'),
        ('{"client_secret_v2": "aZ81kd0sQ"}', "named:22:31", '{"client_secret_v2": "[secret]"}'),
        ('a = "abc1" + "def2"\nauth_token_x: a', "named:5:9,named:14:18", 'a = "[secret]" + "[secret]"\nauth_token_x: a'),
        ('api_token: str = "x9Kd0qLm2Pz"', "named:18:29", 'api_token: str = "[secret]"'),
        ('api_token: Union[str, None] = "x9Kd0qLm2Pz"', "named:31:42", 'api_token: Union[str, None] = "[secret]"'),
        ('apiToken: string | null = "x9Kd0qLm2Pz"', "named:27:38", 'apiToken: string | null = "[secret]"'),
        ('config["api_token"] = "x9Kd0qLm2Pz"', "named:23:34", 'config["api_token"] = "[secret]"'),
        ('Sample: api_token = "x9Kd0qLm2Pz"', "assign:12:32", 'Sample: api_token = "[secret]"'),
        ('label: str = "x9Kd0qLm2Pz"\ndef f(password: str)', "", 'label: str = "x9Kd0qLm2Pz"\ndef f(password: str)'),
        ("Note: the key: plain words", "", "Note: the key: plain words"),
        ('db_credential = "changeme-example"', "", 'db_credential = "changeme-example"'),
    ],
)
def test_secret_spans(text, spans, redacted):
    found = find_secrets(text)
    assert (listed(found), redact(text, found)) == (spans, redacted)


def plain_spans(text: str) -> list[str]:
    """Spans of the three fixed patterns, read character by character."""
    found, word = [], set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")

    def run(at: int, chars) -> int:
        while at < len(text) and text[at] in chars:
            at += 1
        return at

    def assigned(at: int) -> tuple[int, int] | None:
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at : at + len(name)].lower() == name and text[at : at + len(name)].isascii():
                at += len(name)
                at = run(at + (text[at : at + 1] in tuple("\"'")), " ")
                if text[at : at + 1] not in (":", "="):
                    return None
                at = run(at + 1, " ")
                at += text[at : at + 1] in tuple("\"'")
                return (at, end) if (end := run(at, word)) > at else None
        return None

    at = 0
    while at < len(text):
        if hit := assigned(at):
            if hit[1] - hit[0] >= 8:
                found.append((at, 0, hit[1]))
            at = hit[1]
        else:
            at += 1
    for kind, start, chars, least in ((1, "AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 16), (2, "", "0123456789abcdef", 32)):
        at = 0
        while at < len(text):
            end = run(at + len(start), chars) if text.startswith(start, at) else at
            if end - at >= least:
                found.append((at, kind, end))
            at = max(end, at + 1)
    return [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found)]


def test_fixed_patterns_equal_a_plain_scan():
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "api", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIAAB12", "0123456789ab",
             "deadbeef" * 3, "Zz9", "/+", "\n", "é", "ſecret", "K", "x"]
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert [span for span in listed(find_secrets(text)).split(",") if span and not span.startswith("named")] == plain_spans(text), text


@pytest.mark.parametrize(
    "line",  # made up: constants that grow with each line, and a string that is never closed
    ["a = a + a\n", 'html = html + "some words of a page"\n', 'token = token + "x9Kd0qLm2"\n', '\\"'],
)
def test_time_follows_the_length_of_a_text(line):
    text = 'a = "x9Kd0qLm2"\nb = "' + line * (200_000 // len(line))
    start = time.process_time()
    find_secrets(text)
    assert time.process_time() - start < 5


def test_a_constant_that_was_doubled_often_is_still_a_secret():
    text = 'a = "x9Kd0qLm2"\n' + "a = a + a\n" * 5000 + "db_credential = a"
    assert listed(find_secrets(text)) == "named:5:14"
