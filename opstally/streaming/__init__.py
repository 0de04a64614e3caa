"""Structured Streaming jobs that keep inventory tables current as data lands."""
