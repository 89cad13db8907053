def products_after(products, changes):
    versions = [dict(row) for row in products]
    max_sk = max((row["sk_produto"] for row in versions), default=0)
    active_by_id = {}
    for row in versions:
        if row["ativo"] and row["id_produto"] is not None:
            active_by_id.setdefault(row["id_produto"], []).append(row)

    def has_changed(row, change):
        return any(
            None not in (row[col], change[col]) and row[col] != change[col]
            for col in ("nome", "categoria")
        )

    for change in _sorted_changes(changes, "produto"):
        active_rows = active_by_id.get(change["id_produto"], [])
        if any(has_changed(row, change) for row in active_rows):
            for row in active_rows:
                row.update(data_fim=change["data_efetiva"], ativo=False)
            max_sk += 1
            new_version = {"sk_produto": max_sk} | {
                col: change[col] for col in ("id_produto", "nome", "categoria")
            }
            new_version |= {
                "data_inicio": change["data_efetiva"],
                "data_fim": None,
                "ativo": True,
            }
            versions.append(new_version)
            active_by_id[change["id_produto"]] = [new_version]
    return [tuple(row.values()) for row in versions]


def channels_after(channels, changes):
    channels = [dict(row) for row in channels]
    for change in _sorted_changes(changes, "canal"):
        for row in channels:
            if row["id_canal"] is not None and row["id_canal"] == change["id_canal"]:
                if row["regiao"] != change["regiao"]:
                    row.update(regiao=change["regiao"], regiao_anterior=row["regiao"])
    return [tuple(row.values()) for row in channels]


def _sorted_changes(changes, dimension):
    return sorted(
        (row for row in changes if row["dimensao"] == dimension),
        key=lambda row: row["alteracao_id"],
    )
