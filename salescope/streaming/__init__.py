"""Structured Streaming jobs: stateful rollups kept up to date as sales lines
or feed lines arrive, restartable from their checkpoints."""
