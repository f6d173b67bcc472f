"""Tests for replacing folders without losing existing data."""

from pathlib import Path

import pytest

from cupel.sources import storage
from tests.helpers import write_text


def contents(folder: Path) -> dict[str, str]:
    return {
        path.relative_to(folder).as_posix(): path.read_text()
        for path in folder.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def folder(tmp_path) -> Path:
    for name in ("a", "b"):
        write_text(tmp_path / "odd [name]*" / name / "old", name)
    return tmp_path / "odd [name]*"


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_swap_replaces_and_backs_up_only_matching_folders(spark, folder, scheme):
    with storage.swapping_in(spark, f"{scheme}{folder}") as staging_path:
        for name in ("a/new", "c/new", "_SUCCESS"):
            write_text(Path(staging_path.removeprefix(scheme), name), "")

    [backup] = (folder / storage.REPLACED).iterdir()
    assert contents(folder) == {
        "a/new": "",
        "b/old": "b",
        "c/new": "",
        f"{storage.REPLACED}/{backup.name}/a/old": "a",
    }


def test_failed_swap_leaves_folder_unchanged(spark, folder):
    contents_before = contents(folder)
    with pytest.raises(InterruptedError), storage.swapping_in(
        spark, str(folder)
    ) as staging_path:
        write_text(Path(staging_path, "a", "half"), "")
        raise InterruptedError
    assert contents(folder) == contents_before


def test_move_raises_if_destination_exists(spark, folder):
    with pytest.raises(FileExistsError):
        storage.move(spark, str(folder / "a"), str(folder / "b"))
