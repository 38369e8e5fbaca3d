"""Source table catalog: schemas in file order, and foreign keys from carts to the dimensions."""

import datetime as dt
from dataclasses import dataclass, field

# The source tables were exported at 00:00:00 on this date.
EXPORT_DATE = dt.date(2024, 1, 1)
# The label of the payment states that mean "paid in full".
PAID_LABEL = "Pago"


def _parse_columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns and types, grouped by how cleaning treats them.

    `core` columns are always kept, `optional` columns are kept unless mostly null, and `surplus`
    columns are not needed for analysis. `separator` is the field delimiter of its export files.
    """

    name: str
    core: dict[str, str] = field(repr=False)
    optional: dict[str, str] = field(default_factory=dict, repr=False)
    surplus: dict[str, str] = field(default_factory=dict, repr=False)
    separator: str = field(default=";", repr=False)

    @property
    def columns(self) -> dict[str, str]:
        """All column names with their types, in file order."""
        return self.core | self.optional | self.surplus

    @property
    def schema(self) -> str:
        """The declared schema as DDL."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def text_schema(self) -> str:
        """The schema as DDL, with every column typed as string."""
        return ", ".join(f"{name} string" for name in self.columns)


CARTS = Table(
    "carritos",
    core=_parse_columns(
        """
        id bigint, id_cliente bigint, id_campania bigint, id_articulo_ppal bigint,
        id_fpago bigint, estado bigint, estado_pago bigint, fecha_unix bigint, email string,
        provincia string, courier string, monto double, monto_dls double, cantidad int"""
    ),
    optional=_parse_columns(
        "fecha_pago bigint, fecha_devolucion bigint, descuento int, cupon string"
    ),
    surplus=_parse_columns("""
        direccion string, numero string, piso string, dpto string, entrecalles string, cp string,
        localidad string, telefono string, telefono_alternativo string, comentarios string,
        comentarios_internos string, campania string, fecha string, tarjeta_titular string,
        tarjeta_aprobacion string, tarjeta_numero string, tarjeta_codigo string,
        tarjeta_vencimiento string, estado_logistico string, t_entrega string,
        franja_horaria string, nro_guia string, nota_credito string, status_tango string,
        asiento_refacturacion string, fecha_entrega bigint, estado_fecha bigint,
        corte_generado_fecha bigint, fecha_anulado bigint, fecha_pago_pf bigint,
        fecha_aprobacion_bo bigint, fecha_fin_tratamiento bigint, id_oca bigint,
        id_campania_recalc bigint, id_pais_negocio bigint, ano int, fecha_ano int, fecha_mes int,
        fecha_dia int, fecha_hora int, tarjeta_pagos int, indice_hermes int, inbound int,
        corte_generado int, mail_fc_env int, mail_ap_bo int, sms_enviado int, wp_notific int,
        export_hermes int, hermes int, export_bi int, recompra_empresa int, epack int,
        donacion double, pae_final double, costo_logistica double"""),
)

CLIENTS = Table(
    "clientes",
    core=_parse_columns(
        """
        id bigint, nombre string, apellido string, email string, localidad string, sexo string"""
    ),
    optional=_parse_columns(
        "documento string, telefono string, fecha_nacimiento date, empresa string"
    ),
    surplus=_parse_columns("""
        telefono_laboral string, direccion string, numero string, cp string, entrecalles string,
        provincia string, no_email int, export_hermes int, id_pais bigint, id_fidelidad bigint,
        id_localidad bigint, crated timestamp_ntz, created timestamp_ntz, longitud double,
        latitud double"""),
)

CAMPAIGNS = Table(
    "campanias",
    core=_parse_columns("id bigint, campania string"),
    optional=_parse_columns("nota string"),
    surplus=_parse_columns(
        """
        idbase bigint, dbsize int, created timestamp_ntz, updated timestamp_ntz, estado int"""
    ),
    separator=",",
)

ARTICLES = Table(
    "articulos",
    core=_parse_columns("id bigint, nombre string, rubro string"),
    optional=_parse_columns("precio double, estado int, color string"),
    surplus=_parse_columns("""
        descripcion string, sku string, url string, imagen1 string, opciones string,
        email_fc string, parent_articulo bigint, id_articulo_n bigint, id_cobranza bigint,
        id_negocio bigint, id_subnegocio bigint, id_linea_producto bigint, pago_facil int,
        aviso_reposicion int, tiempo_reposicion int, export_bi int, costo_envio double,
        regalia double"""),
    separator=",",
)

PAYMENT_METHODS = Table(
    "formas_pago",
    core=_parse_columns("id bigint, formapago string"),
    optional=_parse_columns("nota string"),
    surplus=_parse_columns("""
        descripcion string, image string, metodo string, asiento_tango string,
        n_estable_gc string, n_estable_pn string, estado int, cuotas int, recuperable int,
        limitar_digitos int, id_gc bigint"""),
)

CART_STATES = Table(
    "estados_carrito",
    core=_parse_columns("id bigint, estado string"),
    optional=_parse_columns("nota string"),
)

PAYMENT_STATES = Table(
    "estados_pago",
    core=_parse_columns("id bigint, estado string"),
    optional=_parse_columns("nota string"),
)

_CHANGE = _parse_columns("id_novedad bigint, lote int, momento_unix bigint")

# CDC feeds: each row holds the full after-image of the changed cart or client.
CART_CHANGES = Table(
    "carritos_novedades", core=_CHANGE | {"operacion": "string"} | CARTS.core
)
CLIENT_CHANGES = Table("clientes_novedades", core=_CHANGE | CLIENTS.core)

# Client requests for erasure of their personal data.
ERASURE_REQUESTS = Table(
    "solicitudes_borrado",
    core=_parse_columns("id_solicitud bigint, id_cliente bigint, momento_unix bigint"),
)

# Unparsed export files, one record per row; `nro` is the record's position in the file.
EXPORT_RECORDS = Table(
    "origen_csv",
    core=_parse_columns(
        "id_linea bigint, tabla string, archivo string, nro int, texto string"
    ),
)


@dataclass(frozen=True)
class Relation:
    """A foreign key from the cart column `key` to a dimension's `id`.

    In the wide table, conflicting column names get `suffix`. If `fills` is set, the dimension's
    same-named columns are instead used only to fill nulls in the cart's columns.
    """

    table: Table
    key: str
    suffix: str
    fills: bool = False


# Listed in join order, which determines precedence when column names conflict.
RELATIONS = (
    Relation(CLIENTS, "id_cliente", "_shcli", fills=True),
    Relation(CAMPAIGNS, "id_campania", "_shcam"),
    Relation(ARTICLES, "id_articulo_ppal", "_shart"),
    Relation(PAYMENT_METHODS, "id_fpago", "_shfp"),
    Relation(CART_STATES, "estado", "_shest"),
    Relation(PAYMENT_STATES, "estado_pago", "_shestp"),
)

DIMENSIONS = tuple(relation.table for relation in RELATIONS)
SOURCE_TABLES = (CARTS, *DIMENSIONS)


def get_relation(dimension: Table) -> Relation:
    """Return the foreign key relation from carts to `dimension`."""
    return RELATIONS[DIMENSIONS.index(dimension)]
