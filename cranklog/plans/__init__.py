"""Jobs that publish tables: conversion, ingest, refresh, history and export.

Nothing published is ever overwritten.  A write goes to a new numbered version,
and readers take complete versions only, so a stopped job leaves the state
before it in force and can simply run again.  Per-run tables are published
together, run by run; state that is replaced as a whole (stored details,
component history) is one version with everything in it.
"""
