"""License mentions in texts that are made up around license texts."""

from pathlib import Path

import pytest

from reelstat.llm import licenses

FOLDER = Path(licenses.__file__).parent / "license_texts"
TEMPLATES = licenses.bundled_templates()


def found(text):
    return [(name, text[a:b]) for name, _, a, b in next(licenses.find_licenses([text], TEMPLATES, 0.8))]


@pytest.mark.parametrize("path", sorted(FOLDER.glob("*.txt")), ids=lambda p: p.stem)
def test_each_bundled_text_is_its_own_license(path):
    text = "Some words stand before it. " + path.read_text(encoding="utf-8") + " And some more after it."
    assert {name for name, _ in found(text)} == {path.stem.split("__")[0]}


def test_every_separate_mention_is_found():
    mit = (FOLDER / "MIT.txt").read_text(encoding="utf-8").strip()
    line = "Licensed under CC BY 4.0"
    text = f"é {mit}\n\n{mit} {line}. {line}. Other words follow here. {mit}"
    assert [(name, part[:10]) for name, part in found(text)] == [
        ("MIT", "Permission"),
        ("MIT", "Permission"),
        ("CC-BY-4.0", "Licensed u"),
        ("CC-BY-4.0", "Licensed u"),
        ("MIT", "Permission"),
    ]
    assert [part for name, part in found(text) if name == "CC-BY-4.0"] == [line, line]
