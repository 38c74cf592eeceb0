"""Landmark-based audio fingerprinting, after Wang, "An Industrial-Strength Audio Search Algorithm" (ISMIR 2003).

A landmark encodes the frequencies and time span of three nearby spectrogram peaks. It is invariant to volume,
sample rate, bit depth and where a recording was trimmed. Recordings are processed in full, streamed in blocks of
a few seconds.
"""

from __future__ import annotations

import subprocess
import wave
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import combinations
from typing import BinaryIO

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from cratewise.schemas import columns
from cratewise.sources.tasks import describe_error, open_source, read_each

# Frames of this length give 8 Hz frequency bins at any sample rate; the selected bins span 96 Hz to 3.6 kHz.
_FRAME_SECONDS = 0.125
_BINS = slice(12, 450)
_FRAMES_PER_SECOND = 40
_BLOCK_SECONDS = 10

# A peak is a local maximum within this many frames and bins that exceeds a fraction of those frames' top magnitude.
_PEAK_FRAMES, _PEAK_BINS = 5, 12
_PEAK_FLOOR = 0.2

_PARTNERS_PER_PEAK = 3
_FRAMES_PER_TIME_STEP = 10


def audio_landmarks(
    files: DataFrame, decoder: Sequence[str] | None = None
) -> DataFrame:
    """Explode each file into one row per distinct ``landmark``. A file with none yields one row with a NULL landmark.

    ``decode_error`` holds the error message if a file couldn't be decoded.

    PCM WAV is read directly. For other formats, ``decoder`` is a command run on the executors that writes the file
    at ``{path}`` to stdout as WAV, such as ``["ffmpeg", "-i", "{path}", "-f", "wav", "-"]``.
    """
    if decoder and "content" in files.columns:
        raise ValueError("A decoder needs files that are given by path.")
    return read_each(
        files,
        partial(_extract_landmark_rows, decoder=decoder),
        columns(landmark="long", decode_error="string"),
    )


def _extract_landmark_rows(
    _: str, source: str | bytes, decoder: Sequence[str] | None
) -> list[tuple]:
    try:
        with _open_decoded_audio(source, decoder) as stream, wave.open(stream) as sound:
            frames, bins = np.hstack(
                [np.empty((2, 0), int), *_find_peaks(_iter_spectrogram_blocks(sound))]
            )
    except (wave.Error, EOFError, OSError, RuntimeError, ValueError) as error:
        return [(None, describe_error(error))]
    landmarks = []
    for second_offset, third_offset in combinations(
        range(1, _PARTNERS_PER_PEAK + 1), 2
    ):
        anchors = np.arange(len(frames) - third_offset)
        low, middle, high = np.sort(
            [
                bins[anchors],
                bins[anchors + second_offset],
                bins[anchors + third_offset],
            ],
            axis=0,
        )
        time_steps = (
            frames[anchors + third_offset] - frames[anchors]
        ) // _FRAMES_PER_TIME_STEP
        landmarks.append(time_steps << 30 | high << 20 | middle << 10 | low)
    return [
        (landmark, None)
        for landmark in np.unique(np.hstack(landmarks)).tolist() or [None]
    ]


@contextmanager
def _open_decoded_audio(
    source: str | bytes, decoder: Sequence[str] | None
) -> Iterator[BinaryIO]:
    if decoder:
        command = [arg.replace("{path}", source) for arg in decoder]
        devnull_redirects = dict.fromkeys(["stdin", "stderr"], subprocess.DEVNULL)
        with subprocess.Popen(
            command, stdout=subprocess.PIPE, **devnull_redirects
        ) as process:
            yield process.stdout
    else:
        with open_source(source) as stream:
            yield stream


def _iter_spectrogram_blocks(sound: wave.Wave_read) -> Iterator[np.ndarray]:
    """Yield successive spectrogram blocks, indexed by frame and frequency bin."""
    sample_rate = sound.getframerate()
    sample_width = sound.getsampwidth()
    channels = sound.getnchannels()
    frame_length = int(sample_rate * _FRAME_SECONDS)
    hop_length = sample_rate // _FRAMES_PER_SECOND
    if frame_length <= 2 * _BINS.start:
        raise wave.Error(
            f"a sample rate of {sample_rate} Hz holds no pitch that is compared"
        )
    samples = np.empty(0)
    while data := sound.readframes(min(sample_rate, 48_000) * _BLOCK_SECONDS):
        pcm = np.frombuffer(
            data, np.uint8, len(data) - len(data) % (sample_width * channels)
        ).reshape(-1, channels, sample_width)
        # 8-bit samples are unsigned. For wider samples, the two most significant bytes give enough precision.
        amplitudes = (
            pcm[..., 0] - 128.0
            if sample_width == 1
            else pcm[..., -1].view(np.int8) * 256.0 + pcm[..., -2]
        )
        samples = np.append(samples, amplitudes.mean(axis=1))
        if len(samples) >= frame_length:
            windows = sliding_window_view(samples, frame_length)[::hop_length]
            magnitudes = np.abs(
                np.fft.rfft(windows * np.hanning(frame_length))[:, _BINS]
            )
            yield np.pad(
                magnitudes,
                [(0, 0), (0, _BINS.stop - _BINS.start - magnitudes.shape[1])],
            )
            samples = samples[len(windows) * hop_length :]


def _find_peaks(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield peak frames and bins in time order. A block's trailing frames are buffered until the next block arrives."""
    buffer = np.empty((0, _BINS.stop - _BINS.start))
    frame_offset = 0
    for block in blocks:
        buffer = np.vstack([buffer, block])
        if len(buffer) > 2 * _PEAK_FRAMES:
            max_over_time = sliding_window_view(
                buffer, 2 * _PEAK_FRAMES + 1, axis=0
            ).max(axis=-1)
            padded = np.pad(max_over_time, [(0, 0), (_PEAK_BINS, _PEAK_BINS)])
            local_max = sliding_window_view(padded, max_over_time.shape[1], axis=1).max(
                axis=1
            )
            interior = buffer[_PEAK_FRAMES:-_PEAK_FRAMES]
            frames, bins = np.nonzero(
                (interior == local_max)
                & (interior > _PEAK_FLOOR * max_over_time.max(axis=1)[:, None])
            )
            yield np.stack([frames + frame_offset, bins])
            buffer = buffer[len(interior) :]
            frame_offset = frame_offset + len(interior)
