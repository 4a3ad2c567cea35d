"""Job entry points that read and write a workspace. Each is safe to interrupt and rerun."""
