"""The corpus pipeline from raw documents to packed tokens, on the smallest tables and some made-up documents."""

import random
from collections import defaultdict

import corpus_pipeline
from vacancylens.llm import bpe
from vacancylens.llm.queries import tokenizer_file


def test_pipeline_keeps_clean_documents_and_mends_the_others(spark, tiny, tmp_path):
    rng = random.Random(12)

    def words(n: int) -> str:
        return " ".join("".join(rng.choice("aeiourstlnm") for _ in range(rng.randint(2, 9))) for _ in range(n))

    clean, copied, passage, own = words(300), words(200), words(70), words(90)
    # Made up for the test; not a real credential.
    secret = "9f1c64a9a4cd9723e1f4eafc27395915e6868ffa"
    base = 10**6
    made = {
        base: clean, base + 1: copied, base + 2: copied, base + 3: f"{words(80)} {passage}", base + 4: f"{own} {passage}",
        base + 5: f'{words(40)} token = "{secret}" {words(9)}',
    }
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    added = spark.createDataFrame([(i, t, 0.25) for i, t in made.items()], "doc_id long, text string, score double")
    docs.unionByName(added, allowMissingColumns=True).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{tiny}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))

    pieces, used = defaultdict(list), defaultdict(int)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[r.doc_id].append((r.piece, bytes(r.ids)))
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 1024
    with open(tokenizer_file(), "rb") as file:
        tokens = bpe.TokenBytes(bpe.read_ranks(file.read()))
    # Each document ends with a mark of one token.
    texts = {i: tokens.decode(b"".join(ids for _, ids in sorted(p))[:-4]).decode() for i, p in pieces.items()}
    found = {i: texts.get(i) for i in made}
    assert found == made | {base + 2: None, base + 4: f"{own} ", base + 5: made[base + 5].replace(secret, "[secret]")}
    # Most other documents are ordinary ones.
    assert len(texts) > 0.5 * docs.count()
