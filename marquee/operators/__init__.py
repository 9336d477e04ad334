"""DataFrame-to-DataFrame operators; each is a plan Catalyst can optimise."""
