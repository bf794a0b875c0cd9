"""Small test corpora. All texts are synthetic, and the edge cases are deliberately malformed."""

import random

from pyspark.sql import functions as F

from copydesk.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "a",
    "  two  spaces \n\n and\ttabs  ",
    "\x00nul\x00 bytes\x00",
    "ÉCOLE İı ß ǅ, «quoted» — dash and separators\u0085",
    "😀 🧑‍🚀 astral 𝒳 字符没有空格。",
    "▁marks▁▁ of ▁ pieces <s> </s> <unk> <|endoftext|> <|startoftext|>x",
    "x" * 20_000,
]
# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "key key_hash row copy class digest position rank route shard slot words lines judged passed kept loss verdict "
    "score spans capture decision size origin epoch weights language n_rows payload record_id original turn order count"
).split()


def words(seed, count, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 10))) for _ in range(count)]


def generate_prose(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return " ".join(words(seed, n_words, alphabet)) + "."


def create_documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0, spread over a few partitions."""
    return create_small_dataframe(spark, enumerate(texts), DOCUMENT_SCHEMA)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
