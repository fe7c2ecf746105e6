"""Pipeline stages that move data between the lake's layers. Each is safe to retry after a failure."""
