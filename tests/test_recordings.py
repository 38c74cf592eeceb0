"""Tests for matching recordings across encodings, using synthetic valid and corrupt audio and a stub decoder."""

import sys
from collections import Counter
from unittest import mock

from cratewise.operators.recordings import cluster_similar_audio
from cratewise.sources import audio
from cratewise.sources.tree import scan_tree
from tests.helpers import assert_same_rows, values
from tests.tunes import synthesize_wav

VERSIONS = {
    "a studio.wav": {"rate": 44_100, "width": 3, "channels": 2},
    "b phone.WAV": {"rate": 8_000, "width": 1},
    "c quiet.wav": {"rate": 11_025, "gain": 0.02},
    "d trimmed.wav": {"rate": 16_000, "skip": 1.013, "seconds": 7.2},
    "e noisy.wav": {"rate": 22_050, "noise": 0.1},
}


def test_clusters_only_versions_of_same_recording(spark, tmp_path):
    for seed in range(8):
        for name, wav_options in VERSIONS.items():
            (tmp_path / f"{seed}{name}").write_bytes(
                synthesize_wav(seed, **{"seconds": 8, **wav_options})
            )
    unrelated_files = [synthesize_wav(seed, 8) for seed in range(100, 140)] + [
        synthesize_wav(seed, gain=0) for seed in (1, 2)
    ]
    unrelated_files += [
        b"",
        b"RIFF\0\0\0\0WAVEfmt junk",
        synthesize_wav(200)[:1001],
        synthesize_wav(201, seconds=0),
    ]
    for i, content in enumerate(unrelated_files):
        (tmp_path / f"other {i}.wav").write_bytes(content)
    expected = [
        (
            f"{tmp_path}/{seed}{name}",
            f"{tmp_path}/{seed}a studio.wav",
            5,
            int(name == "a studio.wav"),
        )
        for seed in range(8)
        for name in VERSIONS
    ]
    rows = cluster_similar_audio(scan_tree(spark, [tmp_path])).toArrow().to_pylist()
    compared_cols = ["full_path", "recording_path", "version_count", "is_best"]
    assert_same_rows(
        [
            [row[name] for name in compared_cols]
            for row in rows
            if row["status"] == "matched"
        ],
        expected,
    )
    assert Counter(row["status"] for row in rows) == {
        "matched": 40,
        "unmatched": 44,
        "undecodable": 2,
    }
    assert all(
        bool(row["decode_error"]) == (row["status"] == "undecodable") for row in rows
    )


def test_non_wav_formats_use_external_decoder(spark, tmp_path):
    (tmp_path / "a.wav").write_bytes(synthesize_wav(1))
    (tmp_path / "b.mp3").write_bytes(b"ID3" + synthesize_wav(1, rate=16_000))
    script = "import sys; sys.stdout.buffer.write(open(sys.argv[1], 'rb').read().removeprefix(b'ID3'))"
    clusters_df = cluster_similar_audio(
        scan_tree(spark, [tmp_path]), decoder=[sys.executable, "-c", script, "{path}"]
    )
    assert values(clusters_df, "recording_path") == [f"{tmp_path}/a.wav"] * 2


def test_reading_in_blocks_preserves_all_landmarks():
    wav_bytes = synthesize_wav(5, seconds=35)
    blockwise_rows = audio._extract_landmark_rows("", wav_bytes, None)
    with mock.patch.object(audio, "_BLOCK_SECONDS", 60):
        assert audio._extract_landmark_rows("", wav_bytes, None) == blockwise_rows
    assert len(blockwise_rows) > 500


def test_extracts_landmarks_from_low_sample_rate_audio():
    rows = audio._extract_landmark_rows("", synthesize_wav(5, rate=4_000), None)
    assert len(rows) > 20 and not any(error for _, error in rows)
