"""Distributed operators: scoring, parameter sets, statistics, sampling and EM fitting."""
