"""Storage for warehouse tables and for intermediate tables in the cluster's shared folder."""
