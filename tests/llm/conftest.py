"""Disable Hypothesis deadlines: these tests share the machine with a JVM, so per-example timings are unreliable."""

from hypothesis import settings

settings.register_profile("corpus", deadline=None)
settings.load_profile("corpus")
