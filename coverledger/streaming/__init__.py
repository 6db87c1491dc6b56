"""Restartable streaming jobs that incrementally update results as new files arrive."""
