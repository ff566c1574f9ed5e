import os
import subprocess
import sys
import tempfile
from pathlib import Path

import loanscope

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from loanscope.operators import kmeans
from loanscope.session import get_spark
spark = get_spark(master="local[2]", shuffle_partitions=2)
points = spark.range(20).selectExpr("id AS sk_loan_fact", "double(id % 2) AS x")
print("clusters", kmeans.fit_kmeans(points, ["x"], k=2, starts=1).centers.ravel().tolist())
"""


def test_kernels_run_from_any_folder():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"SPARK_SUBMIT_OPTS": "-Dspark.ui.enabled=false"}
    run = subprocess.run([sys.executable, "-c", SCRIPT, str(Path(loanscope.__file__).parents[1])], env=env,
                         cwd=tempfile.mkdtemp(prefix="loanscope-elsewhere-"), capture_output=True, text=True, timeout=120)
    assert "clusters [" in run.stdout, run.stderr[-2000:]
