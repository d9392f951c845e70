"""Reusable Column expressions: tier rules, hosts, ISO timestamps, balanced ranking."""
