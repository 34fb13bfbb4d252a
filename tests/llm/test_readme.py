import os
import re
from pathlib import Path

import pytest

from tablewright import llm
from tablewright.cli import main
from tablewright.llm.__main__ import JOBS

EXAMPLES = re.findall(
    r"```python\n(.*?)```",
    Path(llm.__file__).with_name("README.md").read_text(),
    re.DOTALL,
)


@pytest.mark.parametrize("number", range(len(EXAMPLES)))
def test_readme_example_runs(spark, tmp_path, capsys, number):
    exec(
        EXAMPLES[number],
        {
            "spark": spark,
            "data": f"{os.environ['TEST_DATA_DIR']}/sf0.001",
            "output": tmp_path,
        },
    )
    assert capsys.readouterr().out


def test_job_runs_from_cli(spark, corpus_dir, tmp_path):
    main(
        ["chat_texts", corpus_dir, "--result", f"{tmp_path}/texts"],
        {job.__name__: job for job in JOBS},
    )
    conversations = (
        spark.read.parquet(f"{corpus_dir}/conversations.parquet")
        .select("conv_id")
        .distinct()
    )
    assert spark.read.parquet(f"{tmp_path}/texts").count() == conversations.count()
