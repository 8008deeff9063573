"""Data quality rules and cleaning stages that turn raw payments into validated sales."""
