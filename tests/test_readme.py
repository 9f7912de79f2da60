import re
from pathlib import Path


def test_readme_example_runs_and_model_beats_random_baseline(spark, data_dir, tmp_path):
    (snippet,) = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    namespace = {"spark": spark, "data_dir": data_dir, "out": str(tmp_path)}
    exec(snippet, namespace)
    assert namespace["report"].summary.first().roc_auc > 0.5
