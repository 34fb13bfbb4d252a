import os
import re
from pathlib import Path

import pytest

EXAMPLES = re.findall(
    r"```python\n(.*?)```",
    (Path(__file__).parents[1] / "README.md").read_text(),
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
