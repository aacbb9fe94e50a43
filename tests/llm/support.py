"""Small test corpora and reference implementations of the operators. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from crustline.llm.tokens import default_tokenizer_path
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba do el fi gu ha in jo ké lu ma no or pe qui ra so tü ve za".split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|InArrow|ExistingRDD")
CROSS_JOIN_PATTERN = re.compile("CartesianProduct|NestedLoopJoin")


def generate_text(seed: int, num_words: int = 60, words_per_line: int = 20) -> str:
    """Generate lines of random pseudo-words. Texts from different seeds have minimal overlap."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = [
        words[start : start + words_per_line]
        for start in range(0, num_words, words_per_line)
    ]
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


# Null, empty, blank, non-ASCII and very long texts; null IDs; duplicate texts, IDs and rows.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t\r\n"),
    (-4, "Größe 辛口 🍕 x\x00y <|endoftext|>"),
    (-5, generate_text(1001, 30_000)),
    (-6, "z" * 50_000),
    (-7, generate_text(1002)),
    (-8, generate_text(1002)),
    (None, generate_text(1003)),
    (None, None),
    (-9, generate_text(1004)),
    (-9, generate_text(1005)),
    (-10, generate_text(1006)),
    (-10, generate_text(1006)),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame of IDs and texts; extra columns hold their own name."""
    literal_columns = [lit(name).alias(name) for name in extra_columns]
    return create_df(spark, DOCUMENT_SCHEMA, rows).select("*", *literal_columns)


def words_of(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(ASCII_LOWER))


@cache
def library_tokenizer(file: str | None = None) -> Tokenizer:
    """Load a tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(file or default_tokenizer_path())


def reference_token_ids(text: str | None) -> list[int]:
    """Return the token IDs that the ``tokenizers`` library produces for the full text."""
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
