"""The command line runs a pipeline end to end in its own process."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

from starweave.cli import parser


def test_arguments():
    args = parser().parse_args(["backfill", "--tables", "x", "--root", "y", "--months", "2025-10"])
    assert (args.command, args.root, args.months) == ("backfill", "y", "2025-10")
    with pytest.raises(SystemExit):
        parser().parse_args(["song-lake"])


def test_song_lake_from_the_command_line(sf_small, scratch):
    repo = Path(__file__).resolve().parents[1]
    env = {**os.environ, "PYTHONPATH": str(repo)}
    done = subprocess.run(
        [sys.executable, "-m", "starweave", "song-lake", "--tables", sf_small,
         "--target", f"{scratch}/lake"],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "songs" in done.stdout and "artists" in done.stdout
    assert os.path.isdir(f"{scratch}/lake/songs") and os.path.isdir(f"{scratch}/lake/artists")
