"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from accountlens.llm.tokenization import get_tokenizer_path
from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's 12,345.6 — they'll've  gone!!\n\n  Naïve café 　日本語 😀 é ΟΔΟΣ \x00\x1c\x85 end  ",
    "<|endoftext|> <|startoftext|>",
    "a" * 20_000,
    "many words, " * 20_000,
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(documents: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to the literal ``mine``."""
    return documents.withColumns({name: lit("mine") for name in (*names, "a.b c")})


def generate_prose(rng: random.Random, syllables: Sequence[str], num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def generate_fuzz_texts(rng: random.Random, count: int) -> list[str]:
    """Generate short random texts from characters that tokenizers tend to handle differently."""
    fragments = [
        *"aBst'redlm  \n\t.,!?-09éßΣς中😀≠́  　\x85\x1c\x00",
        "'ll",
        " 's",
        " the",
        "   ",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


def encode_with_reference_tokenizer(
    filename: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(filename)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
