"""Synthetic test audio: a seeded random two-voice melody, encoded as WAV with configurable settings."""

import io
import wave

import numpy as np


def synthesize_wav(
    seed, seconds=4.0, skip=0.0, rate=8000, width=2, channels=1, gain=0.9, noise=0.0
):
    """Return WAV bytes for the melody from time ``skip`` to ``seconds``. ``width`` is the sample width in bytes."""
    sample_times = np.arange(int(skip * rate), int(seconds * rate)) / rate
    signal = np.random.default_rng(seed).normal(0, noise, len(sample_times))
    for voice, (min_pitch, max_pitch) in enumerate([(20, 130), (150, 430)]):
        duration_factors, pitch_factors = (
            np.random.default_rng([seed, voice]).random((int(seconds / 0.2) + 1, 2)).T
        )
        note_end_times = np.cumsum(0.2 + 0.2 * duration_factors)
        note_idx = np.searchsorted(note_end_times, sample_times)
        envelope = (
            np.sin(
                np.pi
                * (note_end_times[note_idx] - sample_times)
                / (0.2 + 0.2 * duration_factors[note_idx])
            )
            ** 2
        )
        signal += (
            0.45
            * envelope
            * np.sin(
                2
                * np.pi
                * 8
                * (min_pitch + (max_pitch - min_pitch) * pitch_factors[note_idx])
                * sample_times
            )
        )
    samples = (np.clip(gain * signal, -1, 1) * (2 ** (8 * width - 1) - 1)).astype(
        "<i4"
    ) + (128 if width == 1 else 0)
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as wav_file:
        wav_file.setparams((channels, width, rate, 0, "NONE", ""))
        wav_file.writeframes(
            np.repeat(samples, channels)
            .view(np.uint8)
            .reshape(-1, 4)[:, :width]
            .tobytes()
        )
    return buffer.getvalue()
