import pickle
import subprocess
import sys

from pyspark.serializers import CloudPickleSerializer

from sampletrail.llm import (
    chat_tree,
    gray_index,
    license_scan,
    lz_fingerprint,
    quality,
    simhash,
    tokenization,
    warc,
)
from sampletrail.llm.top_k import top_k

STANDALONE_UNPICKLE_SCRIPT = """
import pickle, sys
from pyspark.core import broadcast
broadcast._from_id = lambda number: None  # Only a worker is sent the broadcasts.
sys.modules["sampletrail"] = None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


def test_tasks_unpickle_without_package_installed(spark, model, tmp_path, monkeypatch):
    pickled_tasks = []
    original_dumps = CloudPickleSerializer.dumps

    def recording_dumps(serializer, task):
        pickled_tasks.append(original_dumps(serializer, task))
        return pickled_tasks[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", recording_dumps)
    numeric_columns = [
        f"id AS {name}"
        for name in ("conv_id", "turn", "page_id", "vec_id", "fingerprint")
    ]
    string_columns = [f"'x' AS {name}" for name in ("text", "role", "url", "html")]
    df = spark.range(1).selectExpr(
        *numeric_columns, *string_columns, "array(id) AS vector"
    )

    chat_tree.unpack_prefix_trees(chat_tree.pack_prefix_trees(df, model), model)
    gray_index.find_hamming_edges(df, 4)
    license_scan.scan_licenses(df)
    lz_fingerprint.with_fingerprints(df, {"fingerprint": "text"})
    quality.score_quality(quality.with_statistics(df), quality.QualityModel(None, None))
    simhash.with_simhash(df)
    tokenization.decode(tokenization.encode(df, model), model)
    top_k(df, df, 1)
    warc.read_archives(warc.write_archives(df, str(tmp_path), None))

    assert len(pickled_tasks) >= 14
    subprocess.run(
        [sys.executable, "-c", STANDALONE_UNPICKLE_SCRIPT],
        input=pickle.dumps(pickled_tasks),
        check=True,
    )
