"""Small files are scanned with a single read and produce the same rows as when streamed."""

import hashlib
import io

import pytest

from cratewise.sources import archives
from tests.packing import tar_bytes, zip_bytes

MEMBERS = [(f"{number}.wav", bytes([number]) * 10) for number in range(5)]
FILES = {
    "a.mp3": b"abc",
    "empty.bin": b"",
    "p.zip": zip_bytes(*MEMBERS),
    "none.zip": zip_bytes(),
    "t.tar": tar_bytes(*MEMBERS),
    "t.tgz": tar_bytes(*MEMBERS, mode="w:gz"),
    # These archives are deliberately truncated to simulate corruption.
    "cut.zip": zip_bytes(*MEMBERS)[:-30],
    "cut.tar": tar_bytes(*MEMBERS)[:1200],
}


class RequestCountingFile(io.FileIO):
    requests = 0

    def read(self, *args):
        self.requests += 1
        return super().read(*args)

    def seek(self, *args):
        self.requests += 1
        return super().seek(*args)


def collect_hashed_rows(path):
    is_archive = path.suffix in (".zip", ".tar", ".tgz")
    return list(
        archives._hash_and_list_file(
            path.name, str(path), "file", is_archive, "md5", "sha1"
        )
    )


@pytest.mark.parametrize("name", FILES)
def test_small_file_is_hashed_and_listed_in_one_read(tmp_path, monkeypatch, name):
    (path := tmp_path / name).write_bytes(FILES[name])
    with monkeypatch.context() as patch, RequestCountingFile(path) as stream:
        patch.setattr(archives, "open_source", lambda source: stream)
        rows = collect_hashed_rows(path)
    assert stream.requests == 1 and rows[0][:2] == (
        None,
        hashlib.md5(FILES[name]).hexdigest(),
    )
    for threshold in (0, len(FILES[name]) // 2, len(FILES[name]), len(FILES[name]) + 1):
        monkeypatch.setattr(archives, "_SMALL_FILE_BYTES", threshold)
        assert collect_hashed_rows(path) == rows
