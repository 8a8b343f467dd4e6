"""Test that the rest of the library does not depend on the optional corpus operators (``caseload.llm``)."""

import subprocess
import sys
from pathlib import Path

import caseload


def test_core_modules_import_without_llm_package():
    root = Path(caseload.__file__).parents[1]
    module_names = (
        ".".join(path.relative_to(root).with_suffix("").parts)
        for path in (root / "caseload").rglob("*.py")
    )
    imports = [
        f"import {name}"
        for name in module_names
        if not name.startswith("caseload.llm.")
    ]
    script = "\n".join(["import sys", "sys.modules['caseload.llm'] = None", *imports])
    subprocess.run([sys.executable, "-c", script], cwd=root, check=True)
