"""What each business report shows, stated once.

Reports run over DataFrames and also exist as named views.  Both are made from
the definitions here: :meth:`Listing.sql` or a statement's text gives SQL with
a ``{name}`` for every table, which stands for a DataFrame in one case and for
a table's name in the other.
"""

from __future__ import annotations

from dataclasses import dataclass

from marquee.functions.money import money_sums, money_total_sql, total_of, weighted


@dataclass(frozen=True)
class Listing:
    """Rows of one table, joined to rows of others.

    ``joins`` has (table, earlier table, the columns that must be equal).
    ``shows`` maps output columns to ``table.column``.  With ``elements`` there
    is a row for every element of that array column, called ``element``; only
    the fields that are shown are read.
    """

    start: str
    shows: dict[str, str]
    joins: tuple[tuple[str, str, tuple[str, ...]], ...] = ()
    elements: str | None = None
    order: str | None = None

    def sql(self, scoped: bool = False) -> str:
        """The listing's SQL; ``scoped`` also requires equal tenants in every join."""
        text = f"SELECT {', '.join(f'{source} AS {name}' for name, source in self.shows.items())} FROM {{{self.start}}} AS {self.start}"
        if self.elements:
            fields = [s.split(".")[1] for s in self.shows.values() if s.startswith("element.")]
            text += f" LATERAL VIEW explode(arrays_zip({', '.join(f'{self.start}.{self.elements}.{f}' for f in fields)})) AS element"
        for table, earlier, columns in self.joins:
            equal = dict.fromkeys((*columns, "tenant_id") if scoped else columns)
            text += f" JOIN {{{table}}} AS {table} ON {' AND '.join(f'{earlier}.{c} = {table}.{c}' for c in equal)}"
        return text + (f" ORDER BY {self.order}" if self.order else "")


ORDER_DETAILS = Listing(
    "ordenes",
    elements="products",
    shows={
        "order_id": "ordenes.order_id", "order_tenant": "ordenes.tenant_id", "customer_email": "ordenes.email", "product_name": "element.name",
        "product_price": "element.price", "total_price": "ordenes.total_price", "order_date": "ordenes.created_at",
    },
)
RESERVATIONS_WITH_MOVIES = Listing(
    "reservas",
    joins=(("horarios", "reservas", ("schedule_id",)), ("peliculas", "horarios", ("movie_id",))),
    shows={
        "reservation_id": "reservas.reservation_id", "reservation_tenant": "reservas.tenant_id", "movie_title": "peliculas.titulo",
        "function_date": "reservas.function_date", "reserved_seats": "reservas.seats",
    },
)
BEST_SELLING_PRODUCTS = Listing(
    "ventas",
    joins=(("productos", "ventas", ("product_id",)),),
    shows={
        "product_id": "ventas.product_id", "nombre_producto": "productos.name", "tenant_id": "productos.tenant_id",
        "cantidad_vendida": "ventas.cantidad_vendida", "ingresos_totales": "ventas.ingresos_totales",
    },
    order="tenant_id ASC NULLS LAST, cantidad_vendida DESC",
)
USER_PURCHASE_HISTORY = Listing(
    "usuarios",
    joins=(("ordenes", "usuarios", ("email", "tenant_id")),),
    shows={
        "user_email": "usuarios.email", "user_tenant": "usuarios.tenant_id", "order_id": "ordenes.order_id", "total_price": "ordenes.total_price",
        "purchase_date": "ordenes.created_at",
    },
)
SHOWING_AVAILABILITY = Listing(
    "horarios",
    joins=(("peliculas", "horarios", ("movie_id",)),),
    shows={
        "movie_title": "peliculas.titulo", "function_date": "horarios.function_date", "available_seats": "horarios.available_seats",
        "function_tenant": "horarios.tenant_id",
    },
)

#: Units sold and revenue per product id inside orders and order tenant; each element is one unit.
PRODUCT_SALES = f"""
SELECT element.product_id, tenant_id, count(*) AS cantidad_vendida, {money_total_sql("element.price")} AS ingresos_totales
FROM {{ordenes}} LATERAL VIEW explode(arrays_zip(products.product_id, products.price)) AS element
GROUP BY element.product_id, tenant_id"""


def reservation_revenue(fan_out: bool = True) -> str:
    """Reservations and order revenue per tenant, each side reduced to a row per user and tenant before they meet."""
    sums = money_sums("total_price")
    reserved, weight = ("r_ids * o_rows", "r_rows") if fan_out else ("r_ids", "1")
    return f"""
WITH reserving AS (
  SELECT email, tenant_id, count(*) AS r_rows, count(reservation_id) AS r_ids FROM {{reservas}} GROUP BY email, tenant_id
), ordering AS (
  SELECT email, tenant_id, count(*) AS o_rows, {', '.join(f'{s} AS {name}' for name, s in sums.items())} FROM {{ordenes}} GROUP BY email, tenant_id
)
SELECT tenant_id AS reservation_tenant, sum({reserved}) AS total_reservations, {total_of(weighted(sums, weight))} AS total_revenue
FROM reserving JOIN ordering USING (email, tenant_id) GROUP BY tenant_id"""


#: View names with their SQL, in the order in which they can be created: best sellers read the sales view.
VIEWS = {
    "vista_detalle_ordenes": ORDER_DETAILS.sql(),
    "vista_reservas_por_tenant": RESERVATIONS_WITH_MOVIES.sql(),
    "vista_ventas_productos": PRODUCT_SALES,
    "vista_ingresos_productos": BEST_SELLING_PRODUCTS.sql(),
    "vista_historial_usuarios": USER_PURCHASE_HISTORY.sql(),
    "vista_disponibilidad_funciones": SHOWING_AVAILABILITY.sql(),
    "vista_reservas_ingresos": reservation_revenue(),
}
