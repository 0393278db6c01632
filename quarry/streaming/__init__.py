"""Structured Streaming jobs: results stay current as input files arrive, and progress is
kept in a checkpoint folder so a restart neither loses nor repeats input."""
