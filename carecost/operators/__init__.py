"""DataFrame operators. Each module groups the steps of one part of the workload."""
