"""Mart delivery: nightly publishing and Russian-language dashboard exports."""
